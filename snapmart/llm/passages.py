"""Removal of passages that an earlier document holds already, found by fixed-block anchors.

A passage counts as repeated when a window of consecutive words also starts in a
document with a smaller id. Any such window holds one whole block of half its
length that stands at a multiple of that length in the other document. So only these
non-overlapping blocks are indexed; every rolling window of the block's length
probes the index, and only around its hits are full windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from snapmart.llm.chunks import Chunk, ChunkTable, known, part_of, short_keys
from snapmart.llm.text import of_documents, running_sums, span_hash, split_words, union_length, word_hashes
from snapmart.session import scratch_dir

OUTPUTS = {"n_words": "long", "n_removed": "long", "kept_sha256": "string", "text": "string"}
HITS, EARLIER = 1, 2


def _windows(chunk: Chunk, width: int):
    """Words, running sums over their hashes, and the words where a window inside one document starts."""
    words = split_words(chunk.data, chunk.offsets)
    sums = running_sums(word_hashes(chunk.data, words))
    doc = of_documents(words.first)
    start = np.flatnonzero(np.arange(len(doc)) + width <= words.first[1:][doc])
    return words, sums, doc, start


def _shared_blocks(keys: np.ndarray, _, owner: np.ndarray):
    """Of probes that meet an indexed block, those that several chunks sent. The lowest bit marks a block."""
    content = keys >> np.uint32(1)
    blocks = np.unique(content[(keys & np.uint32(1)) == 1])
    if not len(blocks):
        return np.empty(0, np.int64), None
    at = np.minimum(np.searchsorted(blocks, content), len(blocks) - 1)
    hit = np.flatnonzero(blocks[at] == content)
    _, one = np.unique(at[hit].astype(np.int64) << 32 | owner[hit], return_index=True)
    hit = hit[one]
    several = np.bincount(at[hit], minlength=len(blocks)) > 1
    return hit[several[at[hit]]], None


def _held_earlier(keys: np.ndarray, ids: np.ndarray, owner: np.ndarray):
    """Windows that start in a document before the sender's first one."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
    least = np.repeat(np.minimum.reduceat(ids[order], first), np.diff(np.r_[first, len(keys)]))
    return order[ids[order] > least], None


def remove_repeats(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, layout: bool = True, outputs: Sequence[str] = tuple(OUTPUTS)
) -> DataFrame:
    """Cut every word covered by a window of words that also starts in a document with a smaller id.

    Returns one row per document: id_col and the outputs asked for. The text keeps the
    white space before each kept word or, without layout, has one space between words;
    kept_sha256 is always that of the latter form. Windows are judged on the input, not
    on what is left. A null or empty text has no words and gives an empty text; a
    document shorter than the window stays whole; of equal texts the one with the
    smallest id stays. Other columns of docs are ignored. Ids must be unique.
    """
    block = window // 2

    def probes(chunk: Chunk, _):
        words, sums, doc, start = _windows(chunk, block)
        aligned = (start - words.first[doc[start]]) % block == 0
        hashes = np.unique(span_hash(sums, start, start + block) & ~np.uint64(1 << 8) | aligned.astype(np.uint64) << np.uint64(8))
        return hashes, short_keys(hashes), None

    def extended(chunk: Chunk, answers: dict):
        words, sums, doc, start = _windows(chunk, block)
        hashes = span_hash(sums, start, start + block)
        code = part_of(hashes, parts) << np.uint64(32) | (short_keys(hashes) & ~np.uint32(1))
        hit = np.zeros(len(doc) + window + 1, np.int32)
        hit[start] = known(code, (answers[HITS][0] & ~np.uint64(1), None) if HITS in answers else None)
        hits = np.r_[0, np.cumsum(hit)]
        full = np.flatnonzero(np.arange(len(doc)) + window <= words.first[1:][doc])
        full = full[hits[full + window - block + 1] > hits[full]]
        hashes, first = np.unique(span_hash(sums, full, full + window), return_index=True)
        return hashes, hashes, chunk.ids[doc[full[first]]]

    def cut(chunk: Chunk, answers: dict) -> pa.Table:
        words, sums, doc, start = _windows(chunk, window)
        hashes, first, same = np.unique(span_hash(sums, start, start + window), return_index=True, return_inverse=True)
        again = known(hashes, answers.get(EARLIER))[same] | (doc[start[first[same]]] < doc[start]) if len(start) else np.zeros(0, bool)
        keep = ~union_length(start[again], window, len(doc))
        kept = np.bincount(doc[keep], minlength=len(chunk.ids))
        plain, at = _kept_bytes(chunk, words, doc, keep, False)
        columns = {
            id_col: pa.array(chunk.ids),
            "n_words": pa.array(np.diff(words.first)),
            "n_removed": pa.array(np.diff(words.first) - kept),
            "kept_sha256": pa.array([hashlib.sha256(plain[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:])], pa.string()),
        }
        if "text" in outputs:
            data, at = _kept_bytes(chunk, words, doc, keep, True) if layout else (plain, at)
            columns["text"] = pa.array([data[a:b].tobytes().decode() for a, b in zip(at[:-1], at[1:])], pa.string())
        return pa.table({k: columns[k] for k in (id_col, *outputs)})

    with ChunkTable(spark, docs, id_col, text_col) as chunks:
        parts = chunks.parts
        hits = chunks.ask(probes, _shared_blocks, HITS, narrow=True)
        earlier = chunks.ask(extended, _held_earlier, EARLIER, hits)
        out = chunks.each(cut, f"{id_col} long, " + ", ".join(f"{k} {OUTPUTS[k]}" for k in outputs), earlier)
        path = scratch_dir(spark, "passages")
        out.write.parquet(path)
    return spark.read.parquet(path)


def _kept_bytes(chunk: Chunk, words, doc: np.ndarray, keep: np.ndarray, layout: bool) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the kept words with white space between them, and where each document's start and end."""
    kept = np.flatnonzero(keep)
    leading = np.r_[True, doc[kept][1:] != doc[kept][:-1]] if len(kept) else np.zeros(0, bool)
    begin = words.start[kept].copy()
    if layout:
        inner = ~leading
        begin[inner] = words.end[kept[inner] - 1]
        first = leading & (kept == words.first[doc[kept]])
        begin[first] = chunk.offsets[doc[kept[first]]]
    else:
        begin -= ~leading
    edge = np.bincount(begin, minlength=len(chunk.data) + 1).astype(np.int32) - np.bincount(words.end[kept], minlength=len(chunk.data) + 1).astype(np.int32)
    mask = np.cumsum(edge[:-1]) > 0
    data = chunk.data
    if not layout:
        data = data.copy()
        spaces = begin[~leading]
        data[spaces] = 32
    sizes = np.r_[0, np.cumsum(mask)]
    return data[mask], sizes[chunk.offsets]
