"""Ready-made runs of the corpus operators over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm import clusters, decontaminate, language, licenses, neardup, packing, passages, quality, resampling, scoring, substrings, vectors, warc
from snapmart.sources.tables import spread, table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(spark, spark.read.parquet(table_path(tables_dir, "documents")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those cut because an earlier document has the passage, and a digest of the rest."""
    return passages.remove_repeats(spark, documents(spark, tables_dir), outputs=("n_words", "n_removed", "kept_sha256"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, those in strings of 200 bytes that occur elsewhere too, and a digest of the rest."""
    return substrings.remove_repeated_strings(spark, documents(spark, tables_dir), outputs=("n_bytes", "n_removed", "n_spans", "kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, packed into sequences of at most 2048: one row per piece."""
    return packing.pack_documents(spark, documents(spark, tables_dir), with_ids=False)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents, held out by id, takes no part in the training."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"))
    model = language.fit(docs.where("NOT held_out"))
    return language.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles overlap by at least 85 percent, and the one to keep of each."""
    return neardup.near_duplicates(spark, documents(spark, tables_dir), percent=85)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label whose cosine is at least 0.93."""
    return vectors.near_duplicate_vectors(spark, spark.read.parquet(table_path(tables_dir, "embeddings")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, repeated payloads as revisits, and report what the archive holds."""
    path = warc.archive_pages(spark, spark.read.parquet(table_path(tables_dir, "pages")))
    page = lambda name: F.regexp_extract(name, "([-0-9]+)$", 1).cast("long")
    records = spark.read.format("warc").load(path).where("record_type IN ('response', 'revisit')")
    size = F.coalesce(F.length("payload").cast("long"), "payload_bytes")
    return records.select(page("record_id").alias("page_id"), size.alias("payload_bytes"), "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or reworded."""
    return decontaminate.find_benchmark_passages(spark, documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more every document resembles those labelled good than the corpus as a whole."""
    good = spark.read.parquet(table_path(tables_dir, "labels")).where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id")
    return scoring.cross_entropy_difference(spark, documents(spark, tables_dir), good)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document: places of plain phrases, and labels from the signature rules."""
    return licenses.scan_licenses(documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules count in every document, and whether it passes them all."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = quality.judged(docs, quality.cascade(docs))
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *measures, base_failed.alias("base_failed"), F.isnull("failed_rule").alias("kept"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding among 16, its distance to the centroid, and how compact the clusters are."""
    return clusters.with_inertia(spark, *clusters.cluster_vectors(spark, spark.read.parquet(table_path(tables_dir, "embeddings"))))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents of 20 words or more, drawn to resemble the benchmark's texts, with every document's weight."""
    return resampling.resample(spark, documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
