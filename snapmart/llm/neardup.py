"""Near-duplicate documents by circulant MinHash, banding and exact comparison of shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.llm.graph import components, stored
from snapmart.llm.text import LOWER, mix, rolling_hash, running_sums, split_words, text_slices, word_hashes

BANDS, ROWS = 22, 5  # of pairs at a similarity of 0.85, about 3 in a million share no band
BLOCK = 1024  # documents compared with as many others in one step
COLUMNS = 4096


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's distinct shingles, ascending, and where each document's start."""
    words = split_words(data, offsets)
    values = word_hashes(LOWER[data], words)
    sums = running_sums(values)
    hashes = rolling_hash(sums, width)
    sizes = np.diff(words.first)
    parts = []
    for a, n in zip(words.first[:-1].tolist(), sizes.tolist()):
        x = np.sort(hashes[a : a + n - width + 1]) if n >= width else rolling_hash(running_sums(values[a : a + n]), n) if n else hashes[:0]
        parts.append(x)
    every = np.concatenate(parts) if parts else hashes[:0]
    ends = np.r_[0, np.cumsum([len(x) for x in parts])].astype(np.int64)
    new = np.ones(len(every), bool)
    new[1:] = every[1:] != every[:-1]
    new[ends[:-1][ends[:-1] < len(every)]] = True
    return every[new], np.r_[0, np.cumsum(new)][ends]


def _permuted(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Band hashes of non-empty sets.

    One permutation scatters the shingles over the 32-bit circle. The second ranks them;
    turned by one more place for each coordinate, it gives all minima.
    """
    scattered = (mix(sets.copy()) >> np.uint64(32)).astype(np.uint32)
    least = np.stack([np.minimum.reduceat(_permuted(scattered + np.uint32(i)), ends[:-1]) for i in range(BANDS * ROWS)], 1).astype(np.uint64)
    bands = np.zeros((len(least), BANDS), np.uint64)
    for i in range(ROWS):
        bands = mix(bands + least[:, i::ROWS] + np.uint64(1))
    return mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _each_set(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at, to, data, offsets in text_slices(batch.column(1), 1 << 20):
            yield batch.column(0)[at:to], *shingle_sets(data, offsets, width)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.view(np.int64)))


class _Sets:
    """The shingle sets of a few texts, to be compared with each other."""

    def __init__(self, texts: pa.ChunkedArray, width: int) -> None:
        parts = [shingle_sets(data, offsets, width) for _, _, data, offsets in text_slices(texts.combine_chunks(), 1 << 20)]
        self.sizes = np.concatenate([np.diff(ends) for _, ends in parts])
        self.row = np.repeat(np.arange(len(self.sizes)), self.sizes)
        _, self.shingle, self.rows = np.unique(np.concatenate([sets for sets, _ in parts]), return_inverse=True, return_counts=True)

    def similar(self, left: np.ndarray, percent: int) -> np.ndarray:
        """Whether each of the left sets is similar to each set by at least percent."""
        of_left = np.zeros(len(self.sizes), bool)
        of_left[left] = True
        shared = np.zeros(len(self.rows), bool)
        shared[self.shingle[of_left[self.row]]] = True
        shared &= self.rows > 1
        here = shared[self.shingle]
        row, column = self.row[here], (np.cumsum(shared) - 1)[self.shingle[here]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(left), len(self.sizes)), np.float32)
        for start in range(0, np.count_nonzero(shared), COLUMNS):
            a, b = np.searchsorted(column, [start, start + COLUMNS])
            dense = np.zeros((len(self.sizes), column[b - 1] - start + 1), np.float32)
            dense[row[a:b], column[a:b] - start] = 1
            common += dense[left] @ dense.T
        return 100 * common >= percent * (self.sizes[left][:, None] + self.sizes - common)


def _one_link_a_group(left: np.ndarray, similar: np.ndarray, ids: np.ndarray, group: np.ndarray) -> pa.Table:
    """Of the links of a document to another group, one is enough."""
    x, y = np.nonzero(similar & (group[left][:, None] != group))
    _, one = np.unique(np.stack([x, group[y]], 1), axis=0, return_index=True)
    return pa.table({"a": ids[left[x[one]]], "b": ids[y[one]]})


def _links_to_centres(members: DataFrame, large: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between documents of one centre: to the centre itself, and of those unlike it to any other.

    The documents of a large centre are compared in several blocks, each with the centre.
    """
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.when(F.col("doc_id") == F.col("centre"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("doc_id"), blocks).cast("int")))
    placed = members.join(large, "centre", "left").select("doc_id", "centre", F.explode(own).alias("block"))

    def compare(rows: pa.Table) -> pa.Table:
        ids, centre = rows["doc_id"].to_numpy(), rows["centre"][0].as_py()
        sets, first = _Sets(rows["text"], width), np.flatnonzero(ids == centre)
        near = sets.similar(first, percent).any(0)
        near[first] = True
        group, rest = np.where(near, centre, ids), np.flatnonzero(~near)
        links = pa.table({"a": ids[near], "b": group[near]})
        if len(rest) and len(ids) > 2:
            links = pa.concat_tables([links, _one_link_a_group(rest, sets.similar(rest, percent), ids, group)])
        return links.append_column("centre", pa.array(np.full(len(links), centre)))

    return texts.join(placed, "doc_id").groupBy("centre", "block").applyInArrow(compare, "a long, b long, centre long")


def _links_between_groups(members: DataFrame, groups: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between documents of one centre that are still in different groups.

    All but a centre's largest group meet all its documents, in blocks of bounded size.
    """
    placed = stored(members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "placed")
    sizes = placed.groupBy("centre", "component").agg(F.count("*").alias("size")).groupBy("centre").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("all"))
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = sizes.where("all > main.size").select("centre", F.col("main.component").alias("main"), blocks(F.col("all") - F.col("main.size")).alias("few"), blocks(F.col("all")).alias("many"))
    apart = placed.join(stored(sizes, "sizes"), "centre").join(texts, "doc_id")
    own, every = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["centre", "doc_id", "component", "text"]
    left = apart.where("component != main").select(*columns, F.lit(True).alias("left"), own("few").alias("i"), "many").select("*", every("many").alias("j")).drop("many")
    right = apart.select(*columns, F.lit(False).alias("left"), own("many").alias("j"), "few").select("*", every("few").alias("i")).drop("few")

    def compare(rows: pa.Table) -> pa.Table:
        left = np.flatnonzero(rows["left"].to_numpy())
        similar = _Sets(rows["text"], width).similar(left, percent)
        similar[:, left] = False
        return _one_link_a_group(left, similar, rows["doc_id"].to_numpy(), rows["component"].to_numpy())

    return left.unionByName(right).groupBy("centre", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of lower-cased word shingles are similar by at least percent.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest id that
    links lead to, itself included) and kept (whether that is its own). A text with fewer
    words than width has its whole word sequence as its only shingle. One without words,
    or null, has none and is linked with nothing. Equal sets are always linked. Other
    columns are ignored; ids must be unique.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets, ends in _each_set(batches, width):
            n = np.diff(ends)
            full = np.flatnonzero(n)
            starts = np.r_[ends[:-1][full], len(sets)]
            prints, bands = np.zeros((2, len(n)), np.uint64), np.zeros((0, BANDS), np.int64)
            if len(full):
                prints[:, full] = [np.add.reduceat(mix(sets ^ np.uint64(seed)), starts[:-1]) for seed in (1, 2)]
                bands = signatures(sets, starts)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n), *(pa.array(x.view(np.int64)) for x in prints), _lists(bands.ravel(), np.r_[0, np.cumsum(n > 0)] * BANDS)], ["doc_id", "n", "print1", "print2", "bands"]
            )

    signed = stored(source.mapInArrow(sign, "doc_id long, n long, print1 long, print2 long, bands array<long>"), "signatures")
    alike = ["n", "print1", "print2"]
    classes = stored(signed.where("n > 0").groupBy(*alike).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "classes")
    copies = stored(signed.select("doc_id", *alike).join(classes, alike).where("doc_id != first").select("doc_id", "first"), "copies")
    distinct = signed.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("bands").alias("band"))

    # Every document has as many bands, so even one that all share holds no more than a 22nd of the rows.
    shared = stored(distinct.withColumn("size", F.count("*").over(Window.partitionBy("band"))).where("size > 1"), "shared")
    weight = stored(shared.groupBy("doc_id").agg(F.sum("size").alias("weight")), "weights")
    # The document that shares most is the likeliest origin of a band's copies.
    centre = stored(shared.join(weight, "doc_id").groupBy("band").agg(F.max(F.struct("weight", -F.col("doc_id"))).alias("c")).select("band", (-F.col("c.col2")).alias("centre")), "centres")
    members = stored(shared.join(centre, "band").select("doc_id", "centre").distinct(), "members")
    large = stored(members.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1"), "large")
    texts = stored(source.join(weight.select("doc_id"), "doc_id", "left_semi"), "texts")
    found = stored(_links_to_centres(members, large, texts, width, percent), "links")
    links, of_large = found.select("a", "b"), large.select("centre")
    groups = stored(components(found.join(of_large, "centre", "left_semi").select("a", "b")), "groups")
    more = stored(_links_between_groups(members.join(of_large, "centre", "left_semi"), groups, texts, width, percent), "links")

    every = links.union(more).union(copies.select("doc_id", "first"))
    found = stored(components(every), "groups").withColumnRenamed("node", "doc_id")
    result = signed.select("doc_id", F.col("n").alias("n_shingles")).join(found, "doc_id", "left").withColumn("component_id", F.coalesce("component", "doc_id"))
    return result.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
