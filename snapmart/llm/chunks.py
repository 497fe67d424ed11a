"""Documents in chunks of a few megabytes, and questions about the whole corpus that chunks ask by hash.

Finding text that repeats anywhere in a corpus needs every window's hash to meet
its equals. One Spark row per window would cost far more than the text itself, so
each chunk sends one row per shuffle partition with a packed array of distinct
hashes. The partition compares the chunks' arrays and answers each chunk. A hash
that a third of all documents hold is sent once per chunk, so none is hot.

The chunks lie in a table bucketed by chunk: answers join it without moving text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.text import text_slices
from snapmart.session import scratch_dir

CHUNK_BYTES = 4 << 20
CHUNK_SCHEMA = "chunk long, ids binary, offsets binary, text binary"
MESSAGE_SCHEMA = "part int, chunk long, topic int, keys binary, extra binary"


class Chunk(NamedTuple):
    """Whole documents, in the order of their ids."""

    chunk: int
    ids: np.ndarray
    offsets: np.ndarray
    data: np.ndarray


def _pack(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    base, n = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        batch = batch.take(pc.sort_indices(batch.column(0)))
        ids = batch.column(0).to_numpy()
        for at, to, data, offsets in text_slices(batch.column(1), chunk_bytes):
            yield pa.RecordBatch.from_arrays(
                [pa.array([base + n]), *(pa.array([x.tobytes()], pa.binary()) for x in (ids[at:to], offsets, data))], ["chunk", "ids", "offsets", "text"]
            )
            n += 1


class ChunkTable:
    """The chunks of documents in a bucketed table that lasts while the context is open."""

    def __init__(self, spark: SparkSession, docs: DataFrame, id_col: str, text_col: str, chunk_bytes: int = CHUNK_BYTES):
        self.chunk_bytes = chunk_bytes
        self.spark, self.parts = spark, int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.path = scratch_dir(spark, "chunks")
        self.name = self.path.rpartition("/")[2].replace("-", "_")
        self.source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def __enter__(self) -> ChunkTable:
        packed = self.source.mapInArrow(partial(_pack, chunk_bytes=self.chunk_bytes), CHUNK_SCHEMA)
        packed.write.bucketBy(self.parts, "chunk").option("path", self.path).option("compression", "zstd").saveAsTable(self.name)
        self.table = self.spark.table(self.name)
        return self

    def __exit__(self, *_) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        for made in (self.path, f"{self.path}-answers"):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def ask(self, question: Callable, answer: Callable, topic: int, told: DataFrame | None = None, narrow: bool = False) -> DataFrame:
        """Answers to the question that every chunk asks about its hashes.

        question(chunk, answers so far) returns ascending hashes, the keys to send for
        them (the hashes themselves or, if narrow, what short_keys makes of them) and a 64-bit value for each, or
        None. answer(keys, values, owner) gets what all chunks sent to one partition, in
        any order; owner says which chunk sent each. It returns the indices to send
        back to their owners, and a value for each, or None.
        """
        parts = self.parts

        def asked(chunk: Chunk, answers: dict) -> pa.Table:
            hashes, keys, values = question(chunk, answers)
            cuts = np.searchsorted(part_of(hashes, parts), np.arange(parts + 1, dtype=np.uint64))
            rows = [(p, chunk.chunk, topic, keys[a:b].tobytes(), b"" if values is None else values[a:b].tobytes()) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            return _messages(rows)

        def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = [row for b in batches for row in zip(*(b.column(i).to_pylist() for i in (0, 1, 3, 4)))]
            if not rows:
                return
            kind = np.uint32 if narrow else np.uint64
            keys = np.frombuffer(b"".join(r[2] for r in rows), kind)
            values = np.frombuffer(b"".join(r[3] for r in rows), np.int64)
            owner = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r[2]) // kind().nbytes for r in rows])
            part, senders = rows[0][0], [r[1] for r in rows]
            del rows
            back, value = answer(keys, values, owner)
            order = np.argsort(owner[back], kind="stable")
            back = back[order]
            cuts = np.searchsorted(owner[back], np.arange(len(senders) + 1))
            sent = keys[back].astype(np.uint64)
            if narrow:
                sent |= np.uint64(part << 32)
            value = np.zeros(0, np.int64) if value is None else value[order].astype(np.int64)
            for sender, a, b in zip(senders, cuts[:-1], cuts[1:]):
                if b > a:
                    yield from _messages([(part, sender, topic, sent[a:b].tobytes(), value[a:b].tobytes())]).to_batches()

        questions = self.each(asked, MESSAGE_SCHEMA, told)
        return questions.repartitionById(parts, "part").mapInArrow(answered, MESSAGE_SCHEMA)

    def mark(self, ids: DataFrame, topic: int) -> DataFrame:
        """Tell each chunk which of its documents have their id among the given ones, as answers whose keys are ids."""

        def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    own = np.frombuffer(own, np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), chunk)), pa.array(own)], ["chunk", "id"])

        def told(rows: pa.Table) -> pa.Table:
            return _messages([(0, rows["chunk"][0].as_py(), topic, rows["id"].to_numpy().astype(np.uint64).tobytes(), b"")])

        own = self.table.select("chunk", "ids").mapInArrow(listed, "chunk long, id long")
        return own.join(ids.toDF("id"), "id", "left_semi").groupBy("chunk").applyInArrow(told, MESSAGE_SCHEMA)

    def keep(self, answers: DataFrame) -> DataFrame:
        """Write answers beside the chunks, for questions that need them again."""
        path = f"{self.path}-answers/{uuid.uuid4().hex}"
        answers.write.parquet(path)
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(path)

    def each(self, work: Callable[[Chunk, dict], pa.Table], schema: str, told: DataFrame | None = None) -> DataFrame:
        """Apply work to every chunk, with the answers it got: by topic, ascending hashes and their values."""
        if told is None:

            def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for i in range(batch.num_rows):
                        yield from work(_chunk(batch, i), {}).to_batches()

            return self.table.mapInArrow(alone, schema)

        def together(chunks: pa.Table, answers: pa.Table) -> pa.Table:
            got: dict[int, list] = {}
            for topic, keys, values in zip(*(answers[c].to_pylist() for c in ("topic", "keys", "extra"))):
                got.setdefault(topic, []).append((np.frombuffer(keys, np.uint64), np.frombuffer(values, np.int64)))
            merged = {}
            for topic, found in got.items():
                keys, values = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(keys)
                merged[topic] = keys[order], values[order] if len(values) else values
            return work(_chunk(chunks, 0), merged)

        return self.table.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(together, schema)


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The shuffle partition of each hash; it rises with the hash."""
    return ((hashes >> np.uint64(40)) * np.uint64(parts)) >> np.uint64(24)


def short_keys(hashes: np.ndarray) -> np.ndarray:
    """32 bits of each hash that its partition doesn't depend on."""
    return (hashes >> np.uint64(8)).astype(np.uint32)


def _messages(rows: list[tuple]) -> pa.Table:
    kinds = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
    return pa.table([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [()] * 5, kinds)], ["part", "chunk", "topic", "keys", "extra"])


def _chunk(rows: pa.Table | pa.RecordBatch, i: int) -> Chunk:
    value = lambda name: rows[name][i].as_buffer()
    return Chunk(rows["chunk"][i].as_py(), np.frombuffer(value("ids"), np.int64), np.frombuffer(value("offsets"), np.int64), np.frombuffer(value("text"), np.uint8))


def known(keys: np.ndarray, answers: tuple[np.ndarray, np.ndarray] | None) -> np.ndarray:
    """Which keys came back as answers."""
    if answers is None or not len(answers[0]) or not len(keys):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(answers[0], keys), len(answers[0]) - 1)
    return answers[0][at] == keys


def value_of(keys: np.ndarray, answers: tuple[np.ndarray, np.ndarray] | None, default: int) -> np.ndarray:
    """The answered value of each key, or the default where none came."""
    if answers is None or not len(answers[0]) or not len(keys):
        return np.full(len(keys), default, np.int64)
    at = np.minimum(np.searchsorted(answers[0], keys), len(answers[0]) - 1)
    return np.where(answers[0][at] == keys, answers[1][at], default)
