"""Prepare documents for language-model training: five stages from raw documents to packed sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the
columns of docs; the last returns sequences. What a stage returns is written, and read
again as the next one's input, so a lost executor costs at most one stage's work.

Documents have the columns doc_id, text, lang and n_chars; any others are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm import decontaminate, language, neardup, packing, passages
from snapmart.llm.graph import stored
from snapmart.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the predicted language in lang; documents without a recognisable language go."""
    own = [F.col(c).alias(f"_{i}") for i, c in enumerate(docs.columns)]  # so that none is replaced, whatever it is called
    found = language.identify(docs.select(*own), language.fit(docs), f"_{docs.columns.index('text')}").where("NOT rejected")
    return found.select(*[F.col("lang_pred" if c == "lang" else f"_{i}").alias(c) for i, c in enumerate(docs.columns)])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = neardup.near_duplicates(spark, docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; documents with nothing left go."""
    changed = passages.remove_repeats(spark, docs, outputs=("n_words", "n_removed", "text")).where("n_removed > 0")
    rest = docs.drop("text", "n_chars").join(changed.where("n_removed < n_words").select("doc_id", "text"), "doc_id")
    rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.join(changed.select("doc_id"), "doc_id", "left_anti").unionByName(rest.select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, word for word or reworded."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    leaks = stored(decontaminate.find_benchmark_passages(spark, docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2048 tokens."""
    return packing.pack_documents(spark, docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
