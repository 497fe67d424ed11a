"""Benchmark passages in documents, paraphrases included, by latent semantic retrieval.

Benchmark items are cut into passages of about a window's length. These are TF-IDF vectors
over hashed words, and a randomised SVD finds the directions they span. Overlapping windows
of all documents are projected onto these and compared with every passage by cosine; where
one comes near and shares enough words, the whole item is checked word by word. Short
items fill little of a window, so their exact copies are found by hashes of word sequences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.graph import stored
from snapmart.llm.text import LOWER, of_documents, ranges, rolling_hash, running_sums, split_words, text_slices, word_hashes

FEATURES = 1 << 14
RANK = 192
WINDOW, STRIDE = 32, 16
PASSAGE = 48  # words of a passage at most; each has a bit of a 64-bit number
TOGETHER = 4096  # windows and passages compared word by word at once
BLOCK_BYTES = 32 << 20  # of projected benchmark items sent to the tasks at once; more are taken in blocks
LEAST, SHORT = 8, 16  # words of an item to tell a reworded one by; items below SHORT are also searched for as they stand
CONTENT = np.zeros(256, bool)  # a word is a run of letters, digits and non-ASCII bytes
CONTENT[[b for b in range(256) if b > 127 or chr(b).isalnum()]] = True


def _words(data: np.ndarray, offsets: np.ndarray):
    lower = LOWER[data]
    words = split_words(lower, offsets, CONTENT)
    hashes = word_hashes(lower, words)
    return words.first, hashes, (hashes >> np.uint64(50)).astype(np.int32)


def _frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each feature occurs. Each task sends one count per feature at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for at, to, data, offsets in text_slices(batch.column(0)):
                first, _, feature = _words(data, offsets)
                rows += to - at
                kind = np.int32 if (to - at) * FEATURES < 1 << 31 else np.int64
                pairs = np.unique(of_documents(first).astype(kind) * kind(FEATURES) + feature)
                seen += np.bincount(pairs % FEATURES, minlength=FEATURES)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[at, -1]), pa.array(np.r_[seen[at], rows])], ["feature", "n"])

    out, total = np.zeros(FEATURES), 0
    for feature, n in docs.mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        if feature < 0:
            total = n
        else:
            out[feature] = n
    return out, total


def _passages(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and item of the nearly equal passages that items are cut into."""
    size = np.diff(first)
    count = np.where(size >= LEAST, -(-size // PASSAGE), 0)
    k, item = ranges(np.zeros(len(size), np.int64), count)
    return first[item] + size[item] * k // count[item], first[item] + size[item] * (k + 1) // count[item], item


def _vectors(feature: np.ndarray, start: np.ndarray, end: np.ndarray, idf: np.ndarray) -> Iterator[np.ndarray]:
    """TF-IDF vectors of passages, a few hundred at a time."""
    for a in range(0, len(start), 256):
        at, row = ranges(start[a : a + 256], end[a : a + 256])
        x = np.zeros((len(start[a : a + 256]), FEATURES), np.float32)
        np.add.at(x, (row, feature[at]), idf[feature[at]])
        yield unit(x)


def _subspace(benchmark: DataFrame, idf: np.ndarray, rounds: int = 3) -> np.ndarray:
    """Features x rank: an orthonormal basis of what the benchmark's vectors span, by randomised SVD.

    Each round multiplies the basis by the items' matrix and its transpose in Spark; a
    task returns one matrix of the basis's own size, summed by blocks of features.
    """
    basis = np.random.default_rng(7).standard_normal((FEATURES, RANK)).astype(np.float32)
    step = FEATURES // 16

    def multiplied(batches: Iterator[pa.RecordBatch], basis: np.ndarray) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, RANK), np.float32)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                first, _, feature = _words(data, offsets)
                for x in _vectors(feature, *_passages(first)[:2], idf):
                    total += x.T @ (x @ basis)
        yield pa.RecordBatch.from_arrays([pa.array(range(16)), pa.array([total[i * step : (i + 1) * step].tobytes() for i in range(16)])], ["block", "part"])

    def added(rows: pa.Table) -> pa.Table:
        return pa.table({"block": rows["block"][:1], "part": [sum(np.frombuffer(x, np.float32) for x in rows["part"].to_pylist()).tobytes()]})

    for _ in range(rounds):
        parts = benchmark.mapInArrow(lambda b, q=basis: multiplied(b, q), "block long, part binary").groupBy("block").applyInArrow(added, "block long, part binary").collect()
        product = np.concatenate([np.frombuffer(r.part, np.float32) for r in sorted(parts)]).reshape(FEATURES, RANK)
        basis = np.linalg.qr(product)[0].astype(np.float32)
    return basis


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, by one addition of len(a) bits for each word of b that a has."""
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(a.tolist()):
        places[word] |= 1 << i
    free = whole = (1 << len(a)) - 1
    for word in b.tolist():
        if word in places:
            used = free & places[word]
            free = (free + used | free - used) & whole
    return len(a) - free.bit_count()


class Model(NamedTuple):
    """Benchmark items as the tasks need them."""

    weighted: np.ndarray  # by feature, its weighted place in the latent space; the last row stands for no word
    ids: list
    words: list[np.ndarray]  # of each item
    sequences: dict[int, tuple[np.ndarray, np.ndarray]]
    latent: np.ndarray  # of each passage, a vector of length one
    item: np.ndarray  # of each passage
    start: np.ndarray  # of each passage, in known
    end: np.ndarray
    vocabulary: np.ndarray  # the items' different words, sorted
    known: np.ndarray  # all items' words, as places in the vocabulary


def _projected(batches: Iterator[pa.RecordBatch], idf: np.ndarray, basis: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Of each item its word hashes and its passages' latent vectors."""
    for batch in batches:
        for at, to, data, offsets in text_slices(batch.column(1)):
            first, hashes, feature = _words(data, offsets)
            start, end, item = _passages(first)
            latent = np.concatenate([np.zeros((0, RANK), np.float32), *(unit(x @ basis) for x in _vectors(feature, start, end, idf))])
            parts = [[x[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])] for x, cut in ((hashes, first), (latent, np.searchsorted(item, np.arange(to - at + 1))))]
            yield pa.RecordBatch.from_arrays([batch.column(0)[at:to], *(pa.array(x, pa.binary()) for x in parts)], ["item_id", "words", "latent"])


def _model(weighted: np.ndarray, items: pa.Table) -> Model:
    ids, words = items["item_id"].to_pylist(), [np.frombuffer(x, np.uint64) for x in items["words"].to_pylist()]
    latent = np.frombuffer(b"".join(items["latent"].to_pylist()), np.float32).reshape(-1, RANK)
    start, end, item = _passages(np.cumsum([0, *map(len, words)]))
    vocabulary, known = np.unique(np.concatenate(words), return_inverse=True)
    return Model(weighted, ids, words, _sequences(words, ids), latent, item, start, end, vocabulary, known)


def find_benchmark_passages(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", cosine: float = 0.35, share: float = 0.6, answer_words: int = 5
) -> DataFrame:
    """Pairs of documents and the benchmark items they hold, word for word or reworded.

    Returns doc_id, item_id, similarity (a window's cosine), common_share (of the
    item's words, those in the longest common subsequence with the text around that
    window; of several windows, the one with most) and has_answer (whether the item's last
    words occur there too). A pair counts from ``share`` on, or from nine tenths of it if the answer is there. Null and empty
    texts match nothing; items of fewer than eight words match only word for word, with a
    similarity of 1; equal items each get their rows. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(text_col).cast("string").alias("text")).where("text IS NOT NULL")
    schema = "doc_id long, item_id long, similarity double, common_share double, has_answer boolean"
    if items.isEmpty():
        return spark.createDataFrame([], schema)
    frequency, total = _frequencies(texts.select("text"))
    idf = np.log((total + 1) / (frequency + 1)).astype(np.float32)
    basis = _subspace(items.select("text"), idf)
    weighted = np.vstack([basis * idf[:, None], np.zeros((1, RANK), np.float32)])  # the last row stands for no word

    projected = stored(items.mapInArrow(lambda batches: _projected(batches, idf, basis), "item_id long, words binary, latent binary").where("length(words) > 0"), "benchmark_items")
    size = projected.agg(F.sum(F.length("words") + F.length("latent"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    found = None
    for block in range(blocks):
        own = projected.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block).toArrow()
        if not own.num_rows:
            continue
        model = spark.sparkContext.broadcast(_model(weighted, own))
        part = texts.mapInArrow(lambda batches, m=model: _matches(batches, m.value, cosine, share, answer_words), schema)
        found = part if found is None else found.union(part)
    return spark.createDataFrame([], schema) if found is None else found


def _sequences(words: list[np.ndarray], ids: list) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length: the sorted hashes of the short items' word sequences, and the items' ids."""
    out = {}
    for n in {len(w) for w in words if 0 < len(w) < SHORT}:
        own = [i for i, w in enumerate(words) if len(w) == n]
        keys = np.concatenate([rolling_hash(running_sums(words[i]), n) for i in own])
        order = np.argsort(keys)
        out[n] = keys[order], np.array([ids[i] for i in own])[order]
    return out


def _copies(sequences: dict[int, tuple[np.ndarray, np.ndarray]], first: np.ndarray, hashes: np.ndarray) -> set[tuple[int, int]]:
    """(document, item id) of short items that stand word for word in a document."""
    out, sums, doc = set(), running_sums(hashes), of_documents(first)
    for n, (keys, ids) in sequences.items():
        found = rolling_hash(sums, n)
        at = np.flatnonzero((keys[np.minimum(np.searchsorted(keys, found), len(keys) - 1)] == found) & (doc[: len(found)] == doc[n - 1 :][: len(found)]))
        a = np.searchsorted(keys, found[at])
        pairs = np.unique(np.stack([doc[at], a]), axis=1)
        item, of = ranges(pairs[1], np.searchsorted(keys, keys[pairs[1]], "right"))
        out.update(zip(pairs[0][of].tolist(), ids[item].tolist()))
    return out


def _near(model: Model, first: np.ndarray, hashes: np.ndarray, feature: np.ndarray, cosine: float, share: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Document, item, first word and cosine of windows that come near a passage of the item and have the given share of its words around them, in order."""
    doc, start, windows = _windows(model.weighted, first, feature)
    at = np.minimum(np.searchsorted(model.vocabulary, hashes), len(model.vocabulary) - 1)
    unknown = len(model.vocabulary)
    known = np.r_[np.where(model.vocabulary[at] == hashes, at, unknown), unknown]
    bits, places = np.uint64(1) << np.arange(PASSAGE, dtype=np.uint64), np.zeros(unknown + 1, np.uint64)
    block = max(1, (1 << 22) // len(windows))
    for p in range(0, len(model.latent), block):
        cosines = model.latent[p : p + block] @ windows.T
        passages, near = np.nonzero(cosines >= cosine)
        for a in range(0, len(near), TOGETHER):
            passage, w = passages[a : a + TOGETHER] + p, near[a : a + TOGETHER]
            size = model.end[passage] - model.start[passage]
            word = np.maximum(first[doc[w]], start[w] - size) + np.arange(WINDOW + 2 * size.max())[:, None]
            text = known[np.where(word < np.minimum(first[doc[w] + 1], start[w] + WINDOW + size), word, len(hashes))]
            held = np.empty(text.shape, np.uint64)
            edges = np.r_[0, np.flatnonzero(np.diff(passage)) + 1, len(passage)]
            for i, j in zip(edges[:-1], edges[1:]):
                own = model.known[model.start[passage[i]] : model.end[passage[i]]]
                np.bitwise_or.at(places, own, bits[: len(own)])
                held[:, i:j] = places[text[:, i:j]]
                places[own] = 0
            whole = (np.uint64(1) << size.astype(np.uint64)) - np.uint64(1)
            free = whole.copy()
            for row in held:  # as in common_words, for all pairs at once
                used = free & row
                free = free + used | free - used
            good = np.flatnonzero(size - np.bitwise_count(free & whole) >= share * size)
            yield doc[w[good]], model.item[passage[good]], start[w[good]], cosines[passage[good] - p, w[good]]


def _matches(batches: Iterator[pa.RecordBatch], model: Model, cosine: float, share: float, answer_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for at, _, data, offsets in text_slices(batch.column(1), 1 << 20):
            first, hashes, feature = _words(data, offsets)
            if not len(hashes):
                continue
            copies = _copies(model.sequences, first, hashes)
            rows += [(batch.column(0)[at + d].as_py(), item, 1.0, 1.0, True) for d, item in copies]
            windows = defaultdict(list)
            for found in _near(model, first, hashes, feature, cosine, 0.9 * share) if len(model.latent) else ():
                for d, item, where, similarity in zip(*(x.tolist() for x in found)):
                    windows[d, item].append((where, similarity))
            for (d, item), near in windows.items():
                if (d, model.ids[item]) in copies:
                    continue
                a, best = model.words[item], None
                for start, end, similarity in _merged(near, len(a) if len(a) > PASSAGE else 0):
                    text = hashes[max(first[d], start - len(a)) : min(first[d + 1], end + WINDOW + len(a))]
                    common = common_words(a, text) / len(a)
                    has_answer = common_words(a[-answer_words:], text) == len(a[-answer_words:])
                    if common >= share * (0.9 if has_answer else 1):
                        best = max(best or (0.0,), (common, similarity, has_answer))
                if best:
                    rows.append((batch.column(0)[at + d].as_py(), model.ids[item], best[1], best[0], best[2]))
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [()] * 5, kinds)], ["doc_id", "item_id", "similarity", "common_share", "has_answer"])


def _merged(near: list[tuple[int, float]], reach: int) -> list[tuple[int, int, float]]:
    """First and last start, and best cosine, of windows that start within reach of the first of them."""
    out: list[tuple[int, int, float]] = []
    for where, similarity in sorted(near):
        if out and where - out[-1][0] <= reach:
            out[-1] = out[-1][0], where, max(out[-1][2], similarity)
        else:
            out.append((where, where, similarity))
    return out


def _windows(weighted: np.ndarray, first: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all documents (document, first word) and their latent vectors.

    These are scaled to length one after the projection, as the passages' are, so that a
    copy comes near however small a part of the item's words the basis holds. A window is two
    neighbouring strides, so each stride is projected once.
    """
    strides = -(-np.diff(first) // STRIDE)
    start, doc = ranges(np.zeros(len(strides), np.int64), strides)
    start = first[doc] + start * STRIDE
    at = start[:, None] + np.arange(STRIDE)
    used = np.where(at < first[doc + 1][:, None], feature[np.minimum(at, len(feature) - 1)], FEATURES)
    projected = np.empty((len(used), weighted.shape[1]), np.float32)
    for a in range(0, len(used), 256):  # few enough rows to stay in the processor's cache
        words = used[a : a + 256]
        total = weighted.take(words[:, 0], 0)
        for i in range(1, STRIDE):
            total += weighted.take(words[:, i], 0)
        projected[a : a + 256] = total
    follows = np.r_[doc[1:] == doc[:-1], False]
    projected[:-1] += projected[1:] * follows[:-1, None]
    window = np.r_[True, doc[1:] != doc[:-1]] | follows  # not a document's last stride, unless it is the only one
    return doc[window], start[window], unit(projected[window])
