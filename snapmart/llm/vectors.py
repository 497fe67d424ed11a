"""Near-duplicate vectors by an inverted multi-index: two codebooks, one for each half, span a grid of cells.

Every vector lies in one cell. It looks for neighbours in the nearest cells, taken in
the order of how far the vector would have to move to get there, until the target
recall is reached; what it meets there is compared in double precision. How far that is
gets measured: on neighbours at exactly the threshold, made from a sample of the vectors.
The codebooks grow with the table, so that a cell holds about as many vectors at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.graph import components, stored

BLOCK = 2048  # vectors compared with as many others at once
NUMBERS = 1 << 20  # components in the vectors that a task takes from each side; BLOCK vectors in any case
ROWS = 1024  # vectors that look for cells at once


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distance of every row of x to every row of y."""
    return np.maximum((x**2).sum(1)[:, None] - 2 * x @ y.T + (y**2).sum(1), 0)


def _codebook(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)]
    for _ in range(rounds):
        nearest = _distances(x, centres).argmin(1)
        sums, count = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, x)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def _moves(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance from each vector to the region of each codeword: 0 for its own."""
    d = _distances(x, centres)
    own = d.argmin(1)
    between = np.sqrt(_distances(centres, centres))[own]
    moves = np.where(between > 1e-9, (d - d[np.arange(len(d)), own][:, None]) / np.maximum(2 * between, 1e-12), 0) ** 2
    moves[np.arange(len(d)), own] = 0
    return moves


def _measured_reach(x: np.ndarray, books: list[np.ndarray], cosine: float, recall: float) -> float:
    """The move within which a neighbour at exactly that cosine is found as often as ``recall``."""
    rng = np.random.default_rng(11)
    across = rng.standard_normal(x.shape)
    across = _unit(across - (across * x).sum(1, keepdims=True) * x)
    near, half, rows = cosine * x + np.sqrt(1 - cosine**2) * across, books[0].shape[1], np.arange(len(x))
    parts = [(slice(None, half), books[0]), (slice(half, None), books[1])]
    return float(np.quantile(sum(_moves(x[:, at], book)[rows, _distances(near[:, at], book).argmin(1)] for at, book in parts), recall))


def _nearest_cells(x: np.ndarray, books: list[np.ndarray], reach: float) -> list[list[int]]:
    """For each vector the cells within reach, its own first, then by distance.

    A cell's distance is the sum of one from each book, so only codewords of the first that
    are within reach themselves are followed, each as far as what is left of it allows.
    """
    half = books[0].shape[1]
    a, b = _moves(x[:, :half], books[0]), _moves(x[:, half:], books[1])
    row, i = np.nonzero(a <= reach)
    pair, j = np.nonzero(b[row] <= (reach - a[row, i])[:, None])
    row, i = row[pair], i[pair]
    own = _distances(x[:, :half], books[0]).argmin(1)[row] * len(books[1]) + _distances(x[:, half:], books[1]).argmin(1)[row]
    cell = i * len(books[1]) + j
    order = np.lexsort((cell, np.where(cell == own, -1, a[row, i] + b[row, j]), row))
    return [c.tolist() for c in np.split(cell[order], np.cumsum(np.bincount(row, minlength=len(x)))[:-1])]


def _local_groups(x: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that links lead to, for each of n nodes."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, x, label[y])
        np.minimum.at(label, y, label[x])
        label = label[label]
        if (label == before).all():
            return label


def near_duplicate_vectors(
    spark: SparkSession, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.93, recall: float = 0.998, per_cell: int = 200, codewords: int = 1024
) -> DataFrame:
    """Link vectors of one label whose cosine reaches the threshold, and group them.

    Returns one row per vector: vec_id, n_links (others linked directly), component_id
    (the smallest id that links lead to, itself included) and kept (whether that is its
    own). Vectors that are null, zero or hold null or non-finite components, and those
    without a label, link with nothing; vectors of different lengths never link.

    There are enough codewords, at most ``codewords`` a half, for about ``per_cell`` vectors in a
    cell. They are fitted on a sample of 32 vectors for each, at least 4096; all vectors are
    indexed and all are queries. ``recall`` is the share of neighbours just at the threshold
    that the search is to find; of nearer ones it finds more. Repeated ids count once; of
    their vectors the greatest counts. Other columns are ignored.
    """
    rows = vectors.groupBy(F.col(id_col).cast("long").alias("vec_id")).agg(F.max(F.struct(F.col(label_col).alias("label"), F.col(vector_col).cast("array<float>").alias("v"))).alias("r")).select("vec_id", "r.*")
    rows = stored(rows, "rows")
    sound = F.expr("label IS NOT NULL AND v IS NOT NULL AND exists(v, x -> x != 0) AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    valid = rows.where(sound).select("vec_id", "label", F.size("v").alias("size"), "v")
    classes = stored(valid.groupBy("label", "size", "v").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors")
    repeated = stored(classes.where("copies > 1").select("label", "v", "first", "copies"), "repeated")
    copies = stored(valid.join(repeated, ["label", "v"]).select("vec_id", "first", "copies"), "copies")

    total, largest = classes.groupBy("label", "size").count().agg(F.coalesce(F.sum("count"), F.lit(0)), F.max("count")).first()
    words = int(min(codewords, max(2, np.sqrt(total / per_cell))))
    sample = max(4096, 32 * words)
    drawn = classes.where(F.pmod(F.xxhash64("first"), F.lit(1 << 20)) < min(1.0, sample / max(total, 1)) * (1 << 20)).select("first", "size", "v").orderBy("first").toArrow() if total else None
    books, dimensions = None, 0
    if drawn is not None and drawn.num_rows:
        dimensions = int(np.bincount(drawn["size"].to_numpy()).argmax())
        x = _unit(_matrix(drawn.filter(pc.equal(drawn["size"], dimensions))["v"].combine_chunks(), dimensions))
        half = max(1, dimensions // 2)
        books = [_codebook(x[:, :half], words), _codebook(x[:, half:], words)] if dimensions > 1 else None
    reach = _measured_reach(x, books, cosine, recall) if books else 0.0
    held = lambda size: F.greatest(F.lit(BLOCK), F.floor(NUMBERS / size))
    width = max(1, len(books[0]) * len(books[1]) * max(BLOCK, NUMBERS // dimensions) // (2 * largest)) if books else 1

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cells where each vector looks, nearest first; its own cell leads."""
        for batch in batches:
            cells: list = [[0]] * batch.num_rows
            fits = np.flatnonzero(batch["size"].to_numpy() == dimensions) if books else []
            for at in range(0, len(fits), ROWS):
                some = fits[at : at + ROWS]
                for i, found in zip(some, _nearest_cells(_unit(_matrix(batch["v"].take(pa.array(some)), dimensions)), books, reach)):
                    cells[i] = found
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    placed = stored(classes.mapInArrow(visits, _ddl(classes) + ", cells array<int>"), "cells")
    # Cells are put together into strips that fill a task: a vector goes once to each strip where it looks, not to every cell.
    key, strip = ["label", "size", "strip"], lambda cell: F.floor(cell / width).cast("int")
    base = placed.withColumn("cells", F.slice("cells", 1, 1)).withColumn("strip", strip(F.col("cells")[0]))
    queries = placed.withColumn("strip", F.explode(F.array_distinct(F.transform("cells", strip)))).withColumn("cells", F.filter("cells", lambda cell: strip(cell) == F.col("strip")))
    blocks = lambda df, name: stored(df.groupBy(*key).agg(F.ceil(F.count("*") / held(F.col("size"))).cast("int").alias(name)), "blocks")
    sizes = stored(blocks(base, "many").join(blocks(queries, "few"), key), "blocks")
    own, every = lambda n: F.pmod(F.xxhash64("first"), F.col(n)).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = queries.join(sizes, key).withColumn("i", own("few")).withColumn("j", every("many")).withColumn("query", F.lit(True))
    right = base.join(sizes, key).withColumn("j", own("many")).withColumn("i", every("few")).withColumn("query", F.lit(False))

    def compare(rows: pa.Table) -> pa.Table:
        left, right = rows.filter(rows["query"]), rows.filter(pc.invert(rows["query"]))
        ids = np.concatenate([left["first"].to_numpy(), right["first"].to_numpy()])
        size = rows["size"][0].as_py()
        x, y = (_unit(_matrix(t["v"].combine_chunks(), size)) for t in (left, right))
        order = np.argsort(ids, kind="stable")
        rank = np.empty(len(ids), int)
        rank[order] = np.arange(len(ids))
        group, count, linked, copies = np.arange(len(ids)), np.zeros(len(ids), np.int64), np.zeros(len(ids), bool), right["copies"].to_numpy()
        flat = lambda cells: cells.combine_chunks().flatten().to_numpy()
        looks, own = flat(left["cells"]), flat(right["cells"])
        at = np.argsort(looks, kind="stable")
        who, looks = np.repeat(np.arange(len(x)), pc.list_value_length(left["cells"]).to_numpy())[at], looks[at]
        for cell in np.unique(own):
            there = np.flatnonzero(own == cell)
            first, last = np.searchsorted(looks, [cell, cell + 1])
            step = max(1, BLOCK * BLOCK // len(there))
            for start in range(first, last, step):
                some = who[start : min(last, start + step)]
                a, b = np.nonzero(x[some] @ y[there].T >= cosine)
                a, b = some[a], len(x) + there[b]
                other = ids[a] != ids[b]
                a, b = a[other], b[other]
                if len(a):
                    np.add.at(count, a, copies[b - len(x)])
                    linked[a] = linked[b] = True
                    group = _local_groups(group[rank[a]], group[rank[b]], len(ids))[group]
        return pa.table({"a": ids[linked], "b": ids[order][group[rank[linked]]], "links": count[linked]})

    found = stored(left.unionByName(right).groupBy(*key, "i", "j").applyInArrow(compare, "a long, b long, links long"), "found")
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    groups = components(found.select("a", "b").union(copies.select("vec_id", "first"))).withColumnRenamed("node", "vec_id")
    out = rows.select("vec_id").join(copies, "vec_id", "left").withColumn("first", F.coalesce("first", "vec_id")).join(links, "first", "left").join(groups, "vec_id", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", n_links.alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)
