"""Language identification: nearest of several clustered centroids per language, by cosine of TF-IDF n-gram vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.graph import stored
from snapmart.llm.text import LOWER, text_slices

DIMENSIONS = 4096
UNKNOWN = "und"
ROWS = 128  # documents whose count vectors are held at once
BEGINNINGS = (8, 16, 32, 64, 128, 256, 512)  # characters of training texts that show how near short texts come
SIZES = DIMENSIONS.bit_length()  # classes of texts by their number of different grams, each twice the one before

# Bytes that belong to no letter become one separator: all ASCII but a-z.
LETTERS = LOWER.copy()
LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def count_vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed three-byte grams, one row per document."""
    b = LETTERS[data].astype(np.uint32)
    if len(b) < 3:
        return np.zeros((len(offsets) - 1, DIMENSIONS), np.float32)
    gram = (b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]) * np.uint32(2654435761) >> np.uint32(20)
    sizes = np.maximum(np.diff(offsets) - 2, 0)
    inside = np.ones(len(gram), bool)
    for edge in offsets[1:-1]:
        inside[max(edge - 2, 0) : edge] = False
    row = np.repeat(np.arange(len(sizes)), sizes)
    return np.bincount(row * DIMENSIONS + gram[inside], minlength=len(sizes) * DIMENSIONS).reshape(-1, DIMENSIONS).astype(np.float32)


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * idf
    return x / np.maximum(np.sqrt((x * x).sum(1, keepdims=True)), 1e-9)


def _clusters(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means from evenly spaced rows."""
    centroids = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)]
    for _ in range(rounds):
        nearest = (x @ centroids.T).argmax(1)
        sums = np.stack([x[nearest == i].sum(0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def _vectors(texts: pa.Array, weigh) -> np.ndarray:
    out = []
    for _, _, data, offsets in text_slices(texts, 1 << 20):
        for a in range(0, len(offsets) - 1, ROWS):
            cut = offsets[a : a + ROWS + 1]
            out.append(weigh(count_vectors(data[cut[0] : cut[-1]], cut - cut[0])))
    return np.concatenate(out) if out else np.zeros((0, DIMENSIONS), np.float32)


def _nearest(texts: pa.Array, idf: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its nearest centroid, the cosine to it, and the text's size class."""
    found = _vectors(texts, lambda x: np.c_[unit_vectors(x, idf) @ centroids, (x > 0).sum(1)])
    best = found[:, :-1].argmax(1)
    return best, found[np.arange(len(best)), best], np.log2(np.maximum(found[:, -1], 1)).astype(int)


def _reach(cosines: np.ndarray, size: np.ndarray) -> list[float]:
    """By size class, the cosine that all but one in a hundred texts have; a class without texts takes that of the one below."""
    out = [0.0]
    for i in range(SIZES):
        own = cosines[size == i]
        out.append(float(np.quantile(own, 0.01)) if len(own) else out[-1])
    return out[1:]


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 800, clusters: int = 4, per_language_bytes: int = 32 << 20) -> list[dict]:
    """Centroids of every language, from about per_language whole texts of each, fewer where these exceed per_language_bytes.

    The sample is drawn by a hash of the id, so it is the same in every run. Rows
    without a language, and texts without a letter or longer than a thirty-second of those bytes, are left out. Each centroid carries its language's reach:
    how near nearly all of its training texts and their beginnings come, by their number of
    different grams, since a short text never comes as near as a long one.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & (F.octet_length("text") <= per_language_bytes // 32) & F.col("text").rlike(r"\p{L}"))
    shares = F.least(F.lit(float(per_language)) / F.count("*"), F.lit(float(per_language_bytes)) / F.sum(F.octet_length("text")))
    share = stored(rows.groupBy("lang").agg(shares.alias("share")), "shares")
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = rows.join(share, "lang").where(draw < F.col("share")).select("lang", "text")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("lang", pa.string()), ("text", pa.string())]))
        table = table.sort_by([("lang", "ascending"), ("text", "ascending")])
        counts = _vectors(table["text"].combine_chunks(), np.asarray)
        idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
        langs = np.array(table["lang"].to_pylist())
        own = {lang: _clusters(unit_vectors(counts[langs == lang], idf), clusters) for lang in np.unique(langs)}
        if not own:
            return
        centroids, of = np.concatenate([*own.values()]).astype(np.float32), np.repeat([*own], [len(c) for c in own.values()])
        texts = table["text"].combine_chunks()
        best, cosines, size = map(np.concatenate, zip(*(_nearest(x, idf, centroids.T) for x in [texts, *(pc.utf8_slice_codeunits(texts, 0, n) for n in BEGINNINGS)])))
        right = of[best] == np.tile(langs, 1 + len(BEGINNINGS))  # not those with another language's label
        reach = {lang: _reach(cosines[right & (of[best] == lang)], size[right & (of[best] == lang)]) for lang in own}
        yield pa.RecordBatch.from_arrays(
            [pa.array(of.tolist()), pa.array([c.tobytes() for c in centroids]), pa.array([idf.tobytes()] * len(of)), pa.array([reach[lang] for lang in of])], ["lang", "centroid", "idf", "reach"]
        )

    return [r.asDict() for r in sample.repartition(1).mapInArrow(train, "lang string, centroid binary, idf binary, reach array<double>").collect()]


def identify(docs: DataFrame, model: list[dict], text_col: str = "text", margin: float = 0.65) -> DataFrame:
    """Add lang_pred, score and rejected to documents.

    score is the cosine to the nearest centroid, from 0 to 1. A null text, or one
    without any letter, gets "und" and 0. rejected says so too for texts that are
    farther from every centroid than margin times the cosine that nearly all of the
    language's own training texts of such a size have. An empty model predicts "und" throughout. All columns
    of docs stay; columns of those three names are replaced.
    """
    langs = [m["lang"] for m in model]
    schema = docs.drop("lang_pred", "score", "rejected").schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    names = [f.name for f in schema][:-3]
    text_at = names.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model:
            centroids = np.stack([np.frombuffer(m["centroid"], np.float32) for m in model]).T
            idf = np.frombuffer(model[0]["idf"], np.float32)
            reach = np.array([m["reach"] for m in model]) * margin
        for batch in batches:
            texts = batch.column(text_at)
            best, score, size = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts), int)
            if model and len(texts):
                best, cosines, size = _nearest(texts, idf, centroids)
                score = np.clip(cosines.astype(float), 0, 1)
            known = np.array([bool(model) and t is not None and has_letter(t) for t in texts.to_pylist()], bool)
            score[~known] = 0
            out = [langs[i] if k else UNKNOWN for i, k in zip(best, known)]
            rejected = ~known if not model else ~known | (score < reach[best, size])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.string()), pa.array(score), pa.array(rejected)], [*names, "lang_pred", "score", "rejected"])

    return docs.select(*names).mapInArrow(predict, schema)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))
