"""Quality rules for documents as a short-circuit cascade, in built-in expressions only.

Each rule is a condition under which a document fails. How many documents a rule rejects
and how long it takes are estimated on a sample; the rules then run in the order of
rejections per second, and a document that fails one is not asked about the others. The
order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.graph import stored

SPACES = r"[\x20\x09-\x0D]+"
POSITION = (1 << 30) - 1  # bits of a packed window that hold its place


class Rule(NamedTuple):
    name: str
    fails: str  # SQL condition over the columns of measured()


RULES = [
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("few_letters", r"10 * length(regexp_replace(text, '\\P{L}+', '')) < 7 * word_chars"),
    Rule("capitals", r"2 * length(regexp_replace(text, '\\P{Lu}+', '')) > length(regexp_replace(text, '\\P{L}+', ''))"),
]
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _window(words: Column, at: Column) -> Column:
    return F.xxhash64(F.get(words, at), F.get(words, at + 1), F.get(words, at + 2))


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add what the rules count in each whole text; columns of these names are replaced, and a null text counts as empty.

    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``), n_lines (with a
    word), n_dup_lines (equal to an earlier one) and n_repeat_words (words in a sequence of
    three that the text holds twice or more). Words are separated by ASCII white space.

    Sequences are compared by 64-bit hashes. To find equal ones, each hash is cut to 34 bits
    that share a long with its place: an array of longs sorts fast. Few places are left in an
    ordinary text, and only those are compared by their whole hash. Every step is a
    column of its own that later ones use more than once, so that Spark computes it once.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    kept = [c for c in docs.columns if c not in MEASURES]
    words, lines, marks, pairs, places = (F.col(c) for c in ("_words", "_lines", "_marks", "_pairs", "_places"))
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    split = docs.select(*kept, F.array_remove(F.split(text, SPACES), "").alias("_words"), F.filter(F.split(text, "\n"), has_word).alias("_lines"))
    counted = split.select(
        *kept,
        "_words",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.sort_array(
            F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda _, i: _window(words, i).bitwiseAND(F.lit(~POSITION)).bitwiseOR(i.cast("long")))
        ).alias("_marks"),
    )
    same = lambda a, b: F.coalesce(F.shiftrightunsigned(a.bitwiseXOR(b), 30) == 0, F.lit(False))
    alike = F.filter(marks, lambda a, i: same(a, F.get(marks, i + 1)) | same(a, F.get(marks, i - 1)))
    place = lambda a: a.bitwiseAND(F.lit(POSITION)).cast("int")
    carried = [c for c in counted.columns if c not in ("_words", "_marks")]
    hashed = counted.select(*carried, F.array_sort(F.transform(alike, lambda a: F.struct(_window(words, place(a)).alias("h"), place(a).alias("p")))).alias("_pairs"))
    equal = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    repeats = F.filter(pairs, lambda a, i: equal(a, F.get(pairs, i + 1)) | equal(a, F.get(pairs, i - 1)))
    placed = hashed.select(*carried, F.sort_array(F.transform(repeats, lambda a: a["p"])).alias("_places"))
    covered = F.zip_with(places, F.slice(places, 2, F.greatest(F.size(places), F.lit(1))), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    return placed.select(*carried, F.aggregate(covered, F.lit(0).cast("long"), lambda n, x: n + x).alias("n_repeat_words"))


def _seconds(work) -> float:
    start = time.perf_counter()
    work()
    return time.perf_counter() - start


def cascade(docs: DataFrame, rules: list[Rule] = RULES, text_col: str = "text", id_col: str = "doc_id", sample_rows: int = 2000) -> list[Rule]:
    """The rules in the order in which a document should meet them.

    About ``sample_rows`` documents, drawn by a hash of their ids, are measured once. One
    count over them tells which rules fail together, so each next rule is judged by what
    it rejects among documents that the earlier ones let pass, for each second it takes.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    drawn = docs.select(id_col, F.col(text_col).alias("text")).where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share * (1 << 20))
    sample = stored(measured(drawn), "sample")
    fails = [F.coalesce(F.expr(r.fails), F.lit(False)) for r in rules]
    counts = sample.groupBy(*[c.alias(f"r{i}") for i, c in enumerate(fails)]).count().collect() if rules else []
    took = lambda column: min(_seconds(sample.agg(F.count_if(column)).collect) for _ in range(2))
    base = took(F.col("text").isNull())
    cost = [max(took(c) - base, base / 4) for c in fails]  # smaller differences between two runs are chance
    order, left = [], set(range(len(rules)))
    while left:
        rejects = {i: sum(r["count"] for r in counts if r[i] and not any(r[j] for j in order)) for i in left}
        best = max(left, key=lambda i: (rejects[i] / cost[i], -cost[i], -i))
        order.append(best)
        left.remove(best)
    return [rules[i] for i in order]


def judged(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """Add the measures and failed_rule, the first of the ordered rules that a document fails, or null for one to keep."""
    failed = F.lit(None).cast("string")
    for rule in reversed(rules):
        failed = F.when(F.expr(rule.fails), F.lit(rule.name)).otherwise(failed)
    renamed = docs if text_col == "text" else docs.drop("text").withColumnRenamed(text_col, "text")
    out = measured(renamed.drop("failed_rule")).withColumn("failed_rule", failed)
    return out if text_col == "text" else out.withColumnRenamed("text", text_col)
