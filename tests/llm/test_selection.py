"""Quality rules, clusters and resampling against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from snapmart.llm import clusters, quality, resampling

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
FOLDED = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up_texts() -> dict[int, str | None]:
    """Invented texts: ordinary, repetitive, shouting, full of symbols, empty and null ones."""
    rng = random.Random(21)
    word = lambda: "".join(rng.choices(["ka", "lo", "été", "tu", "sen"], k=rng.randrange(1, 4)))
    texts = {i: "".join(word() + rng.choice([" ", " ", " ", "\n", "\r\n", "\t"]) for _ in range(rng.randrange(1, 300))) for i in range(60)}
    texts |= {60 + i: " ".join(word() for _ in range(40)) + " one two three" * (i + 1) + " one two" for i in range(20)}
    texts |= {80: None, 81: "", 82: " \n\t", 83: "a b c", 84: "a b c a b c", 85: "ab " * 5000, 86: "A line here\n" * 40, 87: "LOUD WORDS!! " * 5 + "OTHER LOUD ONES " * 30}
    return texts | {88: "x#*$ %& |<> " * 30, 89: "12 34 56 78 " * 9, 90: "a b \x1f c\x85d 😀 " * 3, 91: "a a a a", 92: "a b a b a"}


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", 5, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, n_lines int, failed_rule string").repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def by_id(df):
    return {r[0]: r for r in df.collect()}


def measures(text: str) -> dict[str, int]:
    words = SPACE.findall(text)
    lines = [line for line in text.split("\n") if SPACE.search(line)]
    threes = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(threes)
    covered = {j for i, three in enumerate(threes) if count[three] > 1 for j in range(i, i + 3)}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
    }


def test_measures_and_verdicts(docs, texts, empty):
    got = by_id(quality.judged(docs, quality.cascade(docs)))
    for i, text in texts.items():
        m = measures(text or "")
        assert {k: got[i][k] for k in m} == m, i
        letters = [c for c in text or "" if c.isalpha()]
        fails = {
            "few_words": m["n_words"] < 50,
            "repeated_words": 100 * m["n_repeat_words"] > 50 * m["n_words"],
            "word_length": not 3 * m["n_words"] <= m["word_chars"] <= 10 * m["n_words"],
            "symbols": 10 * m["n_symbols"] > m["n_words"],
            "repeated_lines": 100 * m["n_dup_lines"] > 30 * m["n_lines"],
            "few_letters": 10 * len(letters) < 7 * m["word_chars"],
            "capitals": 2 * sum(map(str.isupper, letters)) > len(letters),
        }
        assert got[i].failed_rule is None if not any(fails.values()) else fails[got[i].failed_rule], i
    assert {r.failed_rule for r in got.values()} >= {None, "few_words", "repeated_words"}
    assert quality.judged(empty, quality.cascade(empty)).count() == 0


def test_rules_that_reject_much_for_little_come_first(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "repeat('a b c d ', 300) AS text")
    slow = r"length(regexp_replace(regexp_replace(text, '(a|b|c)+', ''), '(d|e|f)+', '')) > 0 AND doc_id % 2 = 0"
    rules = [quality.Rule("slow", slow), quality.Rule("never", "n_words < 0"), quality.Rule("covered", "doc_id % 4 = 1"), quality.Rule("quick", "doc_id % 2 = 1")]
    assert [r.name for r in quality.cascade(rows, rules)][:2] == ["quick", "slow"]


def test_a_very_long_text_takes_time_in_proportion(spark):
    rng = random.Random(3)
    long = " ".join(f"w{rng.randrange(300_000)}" for _ in range(400_000))
    rows = spark.createDataFrame([(1, long), (2, "one two three " * 130_000)], "doc_id long, text string")
    start = time.perf_counter()
    got = by_id(quality.measured(rows).drop("text"))
    assert time.perf_counter() - start < 60
    assert (got[1].n_repeat_words, got[2].n_repeat_words) == (measures(long)["n_repeat_words"], 390_000)


def test_threshold_walk_finds_the_nearest_centroid():
    rng = np.random.default_rng(4)
    for size, k, spread in [(1, 1, 5), (3, 9, 4), (64, 16, 60), (2, 40, 1000)]:
        x, centroids = rng.integers(-spread, spread, (500, size)), rng.integers(-spread, spread, (k, size))
        centroids[k // 2] = centroids[0]  # equally near
        want = ((x[:, None] - centroids) ** 2).sum(2)
        best, distance = clusters.nearest_centroids(x, centroids)
        assert (best == want.argmin(1)).all() and (distance == want.min(1)).all()


def test_clusters(spark):
    rng = np.random.default_rng(8)
    vectors = {i: rng.standard_normal(64).astype(np.float32).tolist() for i in range(300)}
    odd = {300: None, 301: [0.0] * 63, 302: [None] + [0.0] * 63, 303: [float("nan")] * 64, 304: [float("inf")] * 64, 305: [3e38] * 64, 306: [-0.001] * 64, 307: vectors[5]}
    rows = spark.createDataFrame([(i, v, "clash") for i, v in (vectors | odd).items()], "vec_id long, embedding array<float>, cluster string").repartition(5)
    got = by_id(clusters.with_inertia(spark, *clusters.cluster_vectors(spark, rows)))

    points = {i: [math.floor(64 * x) for x in v] for i, v in (vectors | {306: odd[306], 307: odd[307]}).items()}
    centroids = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for step in range(4):
        nearest = {i: min((square(p, c), n) for n, c in enumerate(centroids)) for i, p in points.items()}
        if step < 3:
            own = [[points[i] for i in points if nearest[i][1] == n] for n in range(16)]
            centroids = [[sum(x) // len(x) for x in zip(*m)] if m else c for m, c in zip(own, centroids)]
    inertia = Counter()
    for distance, n in nearest.values():
        inertia[n] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert {i: tuple(r)[1:] for i, r in got.items()} == {i: (n, d, inertia[n], sum(inertia.values()), digest[n]) for i, (d, n) in nearest.items()}


def test_clusters_of_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0] * 64), (1, [1.0] * 64), (2, [2.0] * 64)], "vec_id long, embedding array<double>")
    found, centroids = clusters.cluster_vectors(spark, rows)
    assert len(centroids) == 3 and {(r.vec_id, r.distance) for r in found.collect()} == {(1, 0), (2, 0)}
    assert clusters.with_inertia(spark, *clusters.cluster_vectors(spark, rows.where("false"))).count() == 0


def folded_words(text: str | None) -> list[str]:
    return FOLDED.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def buckets_of(text: str | None) -> list[int]:
    words = folded_words(text)
    return [zlib.crc32(x.encode()) % 10000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_buckets_equal_those_of_written_out_features(texts):
    rows = [*texts.values(), "w" * 5000 + " É" + "é" * 3000]
    found = [(n, np.frombuffer(b, np.uint16)) for ns, packed in resampling.text_features(pa.array(rows)) for n, b in zip(ns, packed.to_pylist())]
    assert [n for n, _ in found] == [len(folded_words(t)) for t in rows]
    assert all(Counter(b.tolist()) == Counter(buckets_of(t)) for (_, b), t in zip(found, rows))


def test_resampling(spark, docs, texts, empty):
    target = spark.createDataFrame([("one two three ka lo",), (None,), ("",)], "text string")
    corpus, wanted = Counter(b for t in texts.values() for b in buckets_of(t)), Counter(buckets_of("one two three ka lo"))
    total, goal = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (total + 10000) / ((corpus[b] + 1) * (goal + 10000))))
    want, able = {}, []
    for i, t in texts.items():
        features = buckets_of(t)
        weight = sum(map(gain, features)) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        if len(folded_words(t)) >= 20:
            able.append(i)
    for rank, i in enumerate(sorted(able, key=lambda i: (-want[i][3], i))[: 25 * len(able) // 100], 1):
        want[i][4] = rank
    got = by_id(resampling.resample(spark, docs, target))
    assert {i: list(r) for i, r in got.items()} == want
    assert resampling.resample(spark, empty, target).count() == 0
    nothing = resampling.resample(spark, docs, empty)
    assert nothing.count() == len(texts)
