"""Cross-entropy difference of documents under a target and a background n-gram model.

Both models count the same byte n-grams, so they share one vocabulary and one
smoothing. Counts come from the whole corpus: chunks send theirs, and get back the
corpus-wide counts of the n-grams they hold, so no task needs a whole model.

An n-gram is a number, its first byte the highest. Shorter n-grams are the beginnings
of longer ones, so one sort of the longest serves all widths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from snapmart.llm.chunks import Chunk, ChunkTable, known
from snapmart.llm.text import ranges, slices
from snapmart.session import scratch_dir

ORDER = 5
SMOOTHING = 4.0
TARGET, COUNTS = 1, 2
CHUNK_BYTES = 8 << 20
BATCH_BYTES = 1 << 18  # scored at once, so that arrays stay in the processor's cache
SLOTS = np.uint64(44)  # a table of 2**20 slots
SPREAD = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying by it can be undone
GATHER = np.uint64(pow(int(SPREAD), -1, 1 << 64))


def _bits(width: int) -> np.uint64:
    return np.uint64(8 * width)


def _grams(data: np.ndarray) -> np.ndarray:
    """The ORDER bytes from every place on, also where they reach into the next document."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64) >> _bits(8 - ORDER)


def _tagged(grams: np.ndarray, width: int) -> np.ndarray:
    """The last bytes of n-grams, told from those of other widths."""
    return grams & np.uint64((1 << 8 * width) - 1) | np.uint64(width << 8 * ORDER)


def _changes(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]))


def _count(chunk: Chunk, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all widths, and how many places hold each; places in wanted documents also count 2**32."""
    grams, size = _grams(chunk.data), np.diff(chunk.offsets)
    worth = 1 + (wanted.astype(np.int64) << 32)
    n = np.maximum(size - ORDER + 1, 0)
    ends = [(grams[chunk.offsets[1:][size >= w] - w] >> _bits(ORDER - w), worth[size >= w]) for w in range(1, ORDER)]
    whole = np.repeat(np.tile([True, False], len(n)), np.stack([n, size - n], 1).ravel())
    grams = grams[whole] << np.uint64(1) | np.repeat(wanted, n)
    grams.sort()
    first = _changes(grams)
    times = np.diff(first, append=len(grams))
    grams = grams[first]
    times *= 1 + ((grams & np.uint64(1)).astype(np.int64) << 32)
    grams >>= np.uint64(1)
    parts = []
    for width in range(ORDER, 0, -1):
        if width < ORDER:
            last, value = ends[width - 1]
            grams, times = np.concatenate([grams >> _bits(1), last]), np.concatenate([times, value])
            order = np.argsort(grams)
            grams, times = grams[order], times[order]
        first = _changes(grams)
        grams, times = grams[first], np.add.reduceat(times, first) if len(first) else times
        parts.append((_tagged(grams, width), times))
    return tuple(map(np.concatenate, zip(*parts)))


def _own_counts(grams: np.ndarray, start: np.ndarray, stop: np.ndarray) -> list[np.ndarray]:
    """By width, for each place in the documents [start, stop): how often its document holds the n-gram that starts there."""
    order = np.concatenate([a + np.argsort(grams[a:b]) for a, b in zip(start.tolist(), stop.tolist())])
    size = stop - start
    left = np.repeat(stop, size) - order
    counts = [np.zeros(len(grams), np.float32) for _ in range(ORDER + 1)]
    grams = grams[order]
    new = np.zeros(len(order), bool)
    new[np.cumsum(size) - size] = True
    for width in range(1, ORDER + 1):
        short = grams >> _bits(ORDER - width)
        new[1:] |= short[1:] != short[:-1]
        first = np.flatnonzero(new)
        times = np.add.reduceat(left >= width, first, dtype=np.int32)
        counts[width][order] = np.repeat(times, np.diff(first, append=len(order)))
    return counts


class _Models:
    """Both models for the n-grams of one chunk."""

    def __init__(self, held: np.ndarray, values: np.ndarray):
        order = np.argsort(held)
        held, counts = held[order], values.view(np.float32).reshape(-1, 2)[order]
        at = np.searchsorted(held, np.uint64(ORDER << 8 * ORDER))
        self.grams = held[at:] & np.uint64((1 << 8 * ORDER) - 1)
        of = lambda grams, width: counts[np.searchsorted(held, _tagged(grams, width))]
        p, self.target = np.full((len(self.grams), 2), 1 / 256), []
        for width in range(2, ORDER + 1):
            seen, after = of(self.grams, width), of(self.grams >> _bits(1), width - 1)
            p = (seen + SMOOTHING * p) / (after + SMOOTHING)
            self.target.append((width, seen[:, 0].copy(), after[:, 0].copy()))
        self.bits = -np.log2(p.T, order="C")
        self.table = np.zeros(1 << 64 - int(SLOTS), np.int32)
        often = np.argsort(counts[at:, 1])  # of n-grams that share a slot, the most frequent keeps it
        self.table[self._slot(self.grams[often])] = often

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams * SPREAD) >> SLOTS

    def find(self, grams: np.ndarray) -> np.ndarray:
        """Where each n-gram stands among the chunk's distinct ones."""
        at = self.table[self._slot(grams)]
        missed = np.flatnonzero(self.grams[at] != grams)
        at[missed] = np.searchsorted(self.grams, grams[missed])
        return at

    def bits_without(self, at: np.ndarray, own: list[np.ndarray], places: np.ndarray) -> np.ndarray:
        """Bits of n-grams under the target model less what their own documents count there."""
        p = np.full(len(at), 1 / 256)
        for width, seen, after in self.target:
            start = places + (ORDER - width)
            p = (seen[at] - own[width][start] + SMOOTHING * p) / (after[at] - own[width - 1][start] + SMOOTHING)
        return -np.log2(p)


def cross_entropy_difference(spark: SparkSession, docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document by how much better the target model predicts it than the background model.

    target_ids has one column: ids of the documents the target model counts; the
    background model counts all documents. A target document is scored without its own
    counts in the target model, so being one is no advantage. Returns doc_id, n_tokens (bytes predicted),
    target_loss and background_loss (mean bits a byte) and difference (target minus
    background: the lower, the more the text is like the target). Texts below five
    bytes, null ones included, have no token and null losses. Without any target
    document the target model is uniform. Ids must be unique.
    """

    def counted(chunk: Chunk, answers: dict):
        grams, times = _count(chunk, known(chunk.ids.astype(np.uint64), answers.get(TARGET)))
        keys = grams * SPREAD
        order = np.argsort(keys)
        return keys[order], keys[order], times[order]

    def summed(keys: np.ndarray, values: np.ndarray, owner: np.ndarray):
        distinct, same = np.unique(keys, return_inverse=True)
        totals = np.stack([np.bincount(same, weights=x, minlength=len(distinct)) for x in (values >> 32, values & 0xFFFFFFFF)], 1).astype(np.float32)
        return np.arange(len(keys)), totals.view(np.int64).ravel()[same]

    def scored(chunk: Chunk, answers: dict) -> pa.Table:
        n = np.maximum(np.diff(chunk.offsets) - ORDER + 1, 0)
        losses = np.full((2, len(n)), np.nan)
        wanted = known(chunk.ids.astype(np.uint64), answers.get(TARGET))
        if n.any():
            held, values = answers[COUNTS]
            models = _Models(held * GATHER, values)
        for low, high in slices(chunk.offsets, BATCH_BYTES):
            docs = low + np.flatnonzero(n[low:high])
            if not len(docs):
                continue
            grams = _grams(chunk.data[chunk.offsets[low] : chunk.offsets[high]])
            start, stop = (x[docs] - chunk.offsets[low] for x in (chunk.offsets[:-1], chunk.offsets[1:]))
            places, of = ranges(start, start + n[docs])
            at = models.find(grams[places])
            bits = models.bits[:, at]
            own = wanted[docs]
            if own.any():
                inside = own[of]
                bits[0, inside] = models.bits_without(at[inside], _own_counts(grams, start[own], stop[own]), places[inside])
            losses[:, docs] = np.add.reduceat(bits, np.cumsum(n[docs]) - n[docs], axis=1) / n[docs]
        columns = [pa.array(x, from_pandas=True) for x in (*losses, losses[0] - losses[1])]
        return pa.table([pa.array(chunk.ids), pa.array(n), *columns], [id_col, "n_tokens", "target_loss", "background_loss", "difference"])

    with ChunkTable(spark, docs, id_col, text_col, CHUNK_BYTES) as chunks:
        marked = chunks.keep(chunks.mark(target_ids, TARGET))
        counts = chunks.ask(counted, summed, COUNTS, marked)
        path = scratch_dir(spark, "scores")
        chunks.each(scored, f"{id_col} long, n_tokens long, target_loss double, background_loss double, difference double", counts.union(marked)).write.parquet(path)
    return spark.read.parquet(path)

