"""Removal of byte strings that occur more than once in a corpus, by sparse prefix doubling.

Ranking every byte position by its prefix, and doubling that prefix round by round,
would move many times the corpus per round. Each repeated string holds the same
positions chosen by content (the least hash of 32 bytes within it), so only these
anchors are ranked: by their own 32 bytes first, then with more and more of what
surrounds them, up to the full length. Anchors whose string is unique drop out after
each round, and so do those already known to repeat over the whole length; only
the borders of repeats reach the last round, where single strings are compared.

Of a string that most documents share, each chunk sends one value, not one for each
place, so its different surroundings never gather in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from snapmart.llm.chunks import Chunk, ChunkTable, known, value_of
from snapmart.llm.text import byte_sums, mix, ranges, rolling_hash, span_hash, union_length
from snapmart.session import scratch_dir

OUTPUTS = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string", "kept": "binary"}
GRAM = 32
STEP = 16  # starts that one comparison settles together
ANCHORS, WIDES, NARROWS, SINGLES = 1, 2, 3, 4
REPEATED, SPEAKS = 1, 2  # told of a wide part
UNIQUE, SEVERAL = 1, 2  # sent with a narrow part
MIXED, OPEN = 1, 2  # told of a narrow part


def _several(keys: np.ndarray, _, owner: np.ndarray):
    """Keys that more than one chunk sent."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    return order[np.r_[False, same] | np.r_[same, False]], None


def _repeated(keys: np.ndarray, _, owner: np.ndarray):
    """Keys that occur more than once, and for each of them one chunk that speaks for it.

    The lowest bit of a key says that its sender holds it several times.
    """
    order = np.argsort(keys, kind="stable")
    content = keys[order] >> np.uint64(1)
    new = np.r_[True, content[1:] != content[:-1]]
    run = np.cumsum(new) - 1
    again = (np.bincount(run) > 1) | (np.bincount(run, weights=keys[order] & np.uint64(1)) > 0)
    back = np.flatnonzero(again[run])
    return order[back], REPEATED + SPEAKS * new[back]


def _mixed(keys: np.ndarray, values: np.ndarray, owner: np.ndarray):
    """Keys whose strings have different surroundings, and whether any of these is unique.

    A chunk sends one value for a key, however many surroundings it holds: the least of them, with
    two flags in its lowest bits.
    """
    order = np.lexsort((values, keys))
    k, v = keys[order], values[order]
    start = np.flatnonzero(np.r_[True, k[1:] != k[:-1]])
    last = np.r_[start[1:], len(k)] - 1
    flags = np.bitwise_or.reduceat(v & (SEVERAL | UNIQUE), start)
    mixed = (v[start] >> 2 != v[last] >> 2) | (flags & SEVERAL > 0)
    code = np.repeat(np.where(mixed, MIXED + OPEN * (flags & UNIQUE > 0), 0), last - start + 1)
    back = np.flatnonzero(code)
    return order[back], code[back]


class _Anchored:
    """A chunk's anchors, each with the range of starts whose string it stands for."""

    def __init__(self, chunk: Chunk, length: int):
        n = len(chunk.data)
        self.sums = byte_sums(chunk.data)
        grams = rolling_hash(self.sums, GRAM)
        bits = np.uint64(max(1, n.bit_length()))
        least = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64)
        width, done = length - GRAM + 1, 1
        while done < width:
            step = min(done, width - done)
            least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
            done += step
        # Cut where the anchor changes and where a document's starts begin or end; each piece within a document has one anchor.
        long = np.flatnonzero(np.diff(chunk.offsets) >= length)
        begin, end = chunk.offsets[long], chunk.offsets[long + 1] - length + 1
        cuts = np.unique(np.concatenate([begin, end, np.flatnonzero(least[1:] != least[:-1]) + 1]))
        of = np.searchsorted(begin, cuts, "right") - 1
        inside = np.flatnonzero((of >= 0) & (cuts < np.r_[end, 0][of]))
        self.low, self.high, self.doc = cuts[inside], cuts[inside + 1] - 1, long[of[inside]]
        self.at = (least[self.low] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        self.hash = mix(grams[self.at])  # anchors have the least hashes; mixed again, they spread over all partitions
        self.length, self.offsets = length, chunk.offsets

    def pick(self, which: np.ndarray) -> None:
        self.at, self.low, self.high, self.doc, self.hash = (x[which] for x in (self.at, self.low, self.high, self.doc, self.hash))

    def spreads(self) -> tuple[np.ndarray, ...]:
        """For each step of starts before an anchor: the hash of what all their strings share, that of all they cover, and the starts."""
        step, of = ranges((self.at - self.high) // STEP, (self.at - self.low) // STEP + 1)
        near = self.at[of] - step * STEP
        far = near - STEP + 1
        begin, end = self.offsets[self.doc[of]], self.offsets[self.doc[of] + 1]
        cut = np.maximum(begin - far, 0) * 512 + np.maximum(near + self.length - end, 0)
        place = mix((cut * 512 + step).astype(np.uint64) + np.uint64(1))
        narrow = mix(span_hash(self.sums, near, far + self.length) + step.astype(np.uint64))
        wide = mix(span_hash(self.sums, np.maximum(far, begin), np.minimum(near + self.length, end)) ^ place) & ~np.uint64(1)
        return narrow, wide, np.maximum(far, self.low[of]), np.minimum(near, self.high[of]) + 1


def remove_repeated_strings(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, outputs: Sequence[str] = tuple(OUTPUTS)
) -> DataFrame:
    """Cut every byte covered by a string of the given length that also starts anywhere else.

    Texts are taken as UTF-8 bytes and strings never cross documents; other places in
    the same document count, overlapping ones included. All strings are judged on the
    input, so every copy of a repeated text goes. Returns one row per document: id_col and
    the outputs asked for; kept holds the remaining bytes, which can end within a
    character. A null text counts as empty, and a text below the length stays whole.
    Other columns of docs are ignored. Ids must be unique. length is 64 to 500.
    """
    if not 64 <= length <= 500:
        raise ValueError("length must be from 64 to 500 bytes")

    def repeated_anchors(chunk: Chunk, answers: dict) -> _Anchored:
        found = _Anchored(chunk, length)
        _, same, count = np.unique(found.hash, return_inverse=True, return_counts=True)
        found.pick((count[same] > 1) | known(found.hash, answers.get(ANCHORS)))
        return found

    def anchors(chunk: Chunk, _):
        keys = np.unique(_Anchored(chunk, length).hash)
        return keys, keys, None

    def wides(chunk: Chunk, answers: dict):
        wide, count = np.unique(repeated_anchors(chunk, answers).spreads()[1], return_counts=True)
        return wide, wide | (count > 1).astype(np.uint64), None

    def told_of(wide: np.ndarray, answers: dict) -> np.ndarray:
        told = answers.get(WIDES)
        return value_of(wide, (told[0] & ~np.uint64(1), told[1]) if told else None, 0)

    def narrows(chunk: Chunk, answers: dict):
        narrow, wide, *_ = repeated_anchors(chunk, answers).spreads()
        order = np.lexsort((wide, narrow))
        narrow, wide = narrow[order], wide[order]
        start = np.flatnonzero(np.r_[True, narrow[1:] != narrow[:-1]][: len(narrow)])
        last = np.r_[start[1:], len(narrow)][: len(start)] - 1
        unique = np.r_[0, np.cumsum(told_of(wide, answers) == 0)]
        value = wide[start].view(np.int64) & ~3 | SEVERAL * (wide[start] != wide[last]) | UNIQUE * (unique[last + 1] > unique[start])
        return narrow[start], narrow[start], value

    def judged(chunk: Chunk, answers: dict):
        """Starts known to repeat, and those to compare with the hashes of their strings.

        Where the wide part repeats, all strings between are repeated. Where it is unique but others
        share the narrow part, single strings must be compared; then one chunk for each
        repeated wide part takes part as well.
        """
        found = repeated_anchors(chunk, answers)
        narrow, wide, low, high = found.spreads()
        own, group = told_of(wide, answers), value_of(narrow, answers.get(NARROWS), 0)
        compare = np.where(own & REPEATED > 0, (own & SPEAKS > 0) & (group & OPEN > 0), group & MIXED > 0)
        sure, _ = ranges(low[own & REPEATED > 0], high[own & REPEATED > 0])
        single, _ = ranges(low[compare], high[compare])
        return sure, single, span_hash(found.sums, single, single + length)

    def singles(chunk: Chunk, answers: dict):
        keys = np.unique(judged(chunk, answers)[2])
        return keys, keys, None

    def cut(chunk: Chunk, answers: dict) -> pa.Table:
        sure, single, hashes = judged(chunk, answers)
        _, same, count = np.unique(hashes, return_inverse=True, return_counts=True)
        again = single[(count[same] > 1) | known(hashes, answers.get(SINGLES))]
        gone = union_length(np.r_[sure, again], length, len(chunk.data))
        before = np.r_[False, gone[:-1]]
        before[chunk.offsets[:-1][chunk.offsets[:-1] < len(gone)]] = False
        total = lambda mask: np.diff(np.r_[0, np.cumsum(mask)][chunk.offsets])
        kept, at = chunk.data[~gone], np.r_[0, np.cumsum(~gone)][chunk.offsets]
        parts = [kept[a:b] for a, b in zip(at[:-1], at[1:])]
        columns = {
            id_col: lambda: pa.array(chunk.ids),
            "n_bytes": lambda: pa.array(np.diff(chunk.offsets)),
            "n_removed": lambda: pa.array(total(gone)),
            "n_spans": lambda: pa.array(total(gone & ~before)),
            "kept_sha256": lambda: pa.array([hashlib.sha256(x).hexdigest() for x in parts], pa.string()),
            "kept": lambda: pa.array([x.tobytes() for x in parts], pa.binary()),
        }
        return pa.table({k: columns[k]() for k in (id_col, *outputs)})

    with ChunkTable(spark, docs, id_col, text_col) as chunks:
        told = chunks.keep(chunks.ask(anchors, _several, ANCHORS))
        told = told.unionByName(chunks.keep(chunks.ask(wides, _repeated, WIDES, told)))
        told = told.unionByName(chunks.keep(chunks.ask(narrows, _mixed, NARROWS, told)))
        told = told.unionByName(chunks.ask(singles, _several, SINGLES, told))
        path = scratch_dir(spark, "substrings")
        chunks.each(cut, f"{id_col} long, " + ", ".join(f"{k} {OUTPUTS[k]}" for k in outputs), told).write.parquet(path)
    return spark.read.parquet(path)
