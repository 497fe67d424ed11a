"""Harmonic packing of tokenised documents into fixed-length training sequences.

A sequence of 2048 tokens holds k pieces of at most 2048 // k tokens: the class of k.
Whole sequences' worth of a document go alone. The rest is cut into pieces that fill
a slot of some class, almost or exactly, so each class needs only counting: every k
pieces make a sequence, in each task by itself. What a task has left in unfilled
sequences meets the leftovers of other tasks and is cut anew, end to end.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.text import text_slices
from snapmart.llm.tokens import word_tokens
from snapmart.session import scratch_dir

SCHEMA = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary()), ("task", pa.int64())]
)
COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary, task long"
TASKS_TOGETHER = 64  # leftovers of so many tasks are packed as one stream


def cuts(rest: int, size: int, slack: int) -> list[tuple[int, int]]:
    """Cut the rest of a document into pieces, each with its class: how many such pieces fill a sequence."""
    out = []
    while rest:
        k = size // rest
        if size // k - rest <= slack:
            out.append((rest, k))
            break
        out.append((size // (k + 1), k + 1))
        rest -= size // (k + 1)
    return out


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows) if rows else [()] * len(SCHEMA), SCHEMA)], schema=SCHEMA)


def pack_documents(
    spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, end_id: int = 1, slack: int = 4, with_ids: bool = True
) -> DataFrame:
    """Tokenise documents and place every token in exactly one piece of one sequence.

    Returns one row per piece: doc_id, start (the document's tokens before it), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens (end id included),
    sequence_id, offset (in the sequence, without gaps) and, if asked for, ids as those
    bytes. Each document ends with end_id, so a null or empty text is one token long.
    tokenizer is the path of a word-end BPE file on every machine; by default
    word_bpe_49k.json in the folder TOKENIZER_DIR. A sequence shorter than size is to be
    padded, unless its length is a power of two: the last tokens of a stream of leftovers
    go to sequences of such lengths. Other columns are ignored; repeated rows are packed
    as they come.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, encoder = TaskContext.get().partitionId(), 0, word_tokens(tokenizer)
        plans = [cuts(rest, size, slack) for rest in range(size)]
        unfilled: dict[int, list] = defaultdict(list)
        for batch in batches:
            for at, to, data, offsets in text_slices(batch.column(1)):
                ids, ends = encoder.encode(data, offsets)
                ids = np.insert(ids, ends[1:], end_id).astype("<u4")
                ends = ends + np.arange(len(ends))
                out = []
                for doc, a, b in zip(batch.column(0)[at:to].to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                    start = a
                    for length, k in [(size, 1)] * ((b - a) // size) + plans[(b - a) % size]:
                        piece = ids[start : start + length].tobytes()
                        bin_ = unfilled[k]
                        bin_.append((doc, start - a, length, zlib.crc32(piece), b - a, piece))
                        start += length
                        if len(bin_) == k:
                            offset = 0
                            for *row, piece in bin_:
                                out.append((*row, task << 32 | made, offset, piece if with_ids else None, task))
                                offset += row[2]
                            made += 1
                            bin_.clear()
                yield _batch(out)
        yield _batch([(*row, None, None, piece, task) for k in sorted(unfilled) for *row, piece in unfilled[k]])

    def join_up(rows: pa.Table) -> pa.Table:
        """Lay pieces end to end and cut the stream into sequences."""
        rows = rows.sort_by([("task", "ascending"), ("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]).to_pylist()
        total = sum(r["length"] for r in rows)
        lengths = [size] * (total // size) + [1 << i for i in range(size.bit_length(), -1, -1) if (total % size) >> i & 1]
        base = (1 << 62) + (rows[0]["task"] // TASKS_TOGETHER << 32)
        out, sequence, offset = [], 0, 0
        for r in rows:
            done = 0
            while done < r["length"]:
                length = min(r["length"] - done, lengths[sequence] - offset)
                piece = r["ids"][4 * done : 4 * (done + length)]
                out.append((r["doc_id"], r["start"] + done, length, zlib.crc32(piece), r["doc_tokens"], base + sequence, offset, piece if with_ids else None, r["task"]))
                done, offset = done + length, offset + length
                if offset == lengths[sequence]:
                    sequence, offset = sequence + 1, 0
        return pa.Table.from_batches([_batch(out)])

    path = scratch_dir(spark, "packing")
    docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(pack, COLUMNS).write.parquet(path)
    pieces = spark.read.schema(COLUMNS).parquet(path)
    left = pieces.where("sequence_id IS NULL").groupBy(F.expr(f"task div {TASKS_TOGETHER}")).applyInArrow(join_up, COLUMNS)
    return pieces.where("sequence_id IS NOT NULL").unionByName(left).drop("task", *([] if with_ids else ["ids"]))
