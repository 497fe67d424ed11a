"""Importance resampling: draw documents from a corpus so that they resemble a target set.

Texts are described by how often each hashed word and word pair occurs. A bucket's gain
tells how much more of the target than of the corpus lies in it, and a document's weight
is its mean gain. Noise added to the weights turns "the highest scores" into a draw.

A feature's bucket comes from its CRC-32. The distinct words of a block of texts form an
Aho-Corasick dictionary, bounded by delimiters, that holds each word's CRC and length. One
scan yields the words' numbers in order, and the CRC of a pair follows from those of its words,
so that no pair is ever put together as text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.graph import stored
from snapmart.llm.text import split_words, text_slices

BUCKETS = 10000
BLOCK_BYTES = 8 << 20
# Lower-cases A-Z; every other byte that belongs to no word, below 128 and neither digit nor letter, becomes a space.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


@lru_cache(4096)
def _shifted(length: int) -> np.ndarray:
    """What a CRC-32 becomes when ``length`` zero bytes follow, for every value of each of its four bytes."""
    if length == 1:
        one = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32) ^ np.uint32(zlib.crc32(b"\0"))
        return np.stack([one, *(np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(3))])
    half = _shifted(length // 2)
    twice = _shift(_shift(_BYTES, half), half)
    return _shift(twice, _shifted(1)) if length % 2 else twice


_BYTES = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)


def _shift(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings joined, from their own and the second one's length in bytes."""
    out = np.empty(len(first), np.uint32)
    order = np.argsort(length, kind="stable")
    sizes, start = np.unique(length[order], return_index=True)
    for size, at in zip(sizes.tolist(), np.split(order, start[1:])):
        out[at] = _shift(first[at], _shifted(size)) ^ second[at]
    return out


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """For runs of texts: the number of words of each, and the buckets of its features as 16-bit numbers.

    Every word is followed by its pair with the next one. A null text has no features.
    """
    for _, _, data, offsets in text_slices(texts, BLOCK_BYTES):
        folded = data.tobytes().translate(FOLDED)
        first = split_words(np.frombuffer(folded, np.uint8), offsets).first
        text = (b" " + b" ".join(folded[a:b] for a, b in zip(offsets[:-1], offsets[1:])) + b" ").decode()
        dictionary, payloads = ahocorasick.Automaton(ahocorasick.STORE_INTS), []
        for word in set(text.split(" ")) - {""}:
            dictionary.add_word(f" {word} ", len(payloads))
            raw = word.encode()
            payloads.append((zlib.crc32(raw), zlib.crc32(b" " + raw), len(raw) + 1))
        n = np.diff(first)
        buckets = np.empty((first[-1], 2), np.uint16)
        paired = np.ones((first[-1], 2), bool)
        if payloads:
            dictionary.make_automaton()
            seen = np.fromiter(map(itemgetter(1), dictionary.iter(text)), np.int32)
            crc, spaced, length = np.array(payloads, np.int64).T
            after = np.roll(seen, -1)
            buckets[:, 0] = (crc % BUCKETS)[seen]
            buckets[:, 1] = joined_crc(crc.astype(np.uint32)[seen], spaced.astype(np.uint32)[after], length[after]) % np.uint32(BUCKETS)
            paired[first[1:][n > 0] - 1, 1] = False
        ends = np.r_[0, np.cumsum(2 * n - (n > 0))] * 2
        yield n, pa.Array.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(buckets[paired])]).cast(pa.binary())


def hashed_features(texts: DataFrame) -> DataFrame:
    """(id, text) rows as id, n_words and the packed buckets of the features."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for n, buckets in text_features(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(n)), pa.array(n), buckets], ["doc_id", "n_words", "buckets"])
                at += len(n)

    return texts.mapInArrow(extract, "doc_id long, n_words long, buckets binary")


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All buckets of some rows, and where those of each row start; one more entry closes the last."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.uint16), np.cumsum([0, *map(len, rows)]) // 2


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How many features of all texts lie in each bucket. A task sends at most one row a bucket, whatever it reads."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            total += np.bincount(_unpacked(batch.column(0))[0], minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for r in features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, every bucket counted once more."""
    s, t = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist())])


def resample(
    spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text"
) -> DataFrame:
    """Draw a share of the documents with at least ``min_words`` words, likelier the more they resemble the target texts.

    Returns for every document doc_id, n_features, weight (its mean gain, rounded down; 0
    without words), score (weight plus noise from a hash of the id) and rank among those
    drawn, else null. Equal scores rank by id. Words are runs of digits, letters and all
    characters beyond ASCII, with A-Z lower-cased; a null text has none. Repeated rows
    count and are drawn as they come; a row without an id is never drawn.

    Only the counts of 10,000 buckets reach the Spark driver. Ranks come from a
    distributed sort: a row's place in its part of the order, after all earlier parts.
    """
    features = stored(hashed_features(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))), "features")
    wanted = hashed_features(target.select(F.lit(0).cast("long"), F.col(target_col).cast("string")))
    gains = bucket_gains(bucket_counts(features), bucket_counts(wanted))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, start = _unpacked(batch.column(2))
            n, sums = np.diff(start), np.r_[0, np.cumsum(gains[buckets])]
            weight = np.diff(sums[start]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(n), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])

    weighed = features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "scores")
    able = F.coalesce((F.col("n_words") >= min_words) & F.col("score").isNotNull(), F.lit(False))
    # The id that Spark gives to sorted rows holds the part in its upper bits and the place in it below.
    placed = stored(scored.withColumn("able", able).orderBy(F.desc("able"), F.desc("score"), "doc_id").withColumn("place", F.monotonically_increasing_id()), "placed")
    part = F.shiftright("place", 33)
    sizes = sorted(tuple(r) for r in placed.groupBy(part.alias("part")).agg(F.count("*"), F.count_if("able")).collect())
    before = np.cumsum([0, *(n for _, n, _ in sizes)]).tolist()
    drawn = percent * sum(n for _, _, n in sizes) // 100
    starts = spark.createDataFrame([(p, b) for (p, _, _), b in zip(sizes, before)], "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(F.broadcast(starts), part == F.col("part")).select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
