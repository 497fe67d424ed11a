"""Readers for the Parquet tables the jobs start from.

Every read names its columns explicitly, so the scan prunes columns and a table
whose file schema drifts fails loudly instead of feeding wrong types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapmart.schemas import API_PAGES_SCHEMA, LAKE_FILES_SCHEMA, RAW_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_market_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw history table: one row per (coin_id, snapshot_at)."""
    return _read(spark, table_path(tables_dir, "market_history"), RAW_SCHEMA)


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the input has fewer splits than cores.

    Whole-file rows are costly to parse, and a listing stored as a few large row
    groups would otherwise be parsed by a few tasks. A listing that already
    arrives in enough splits is left as it is, so no shuffle is added then.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_lake_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A whole-file listing of the lake: path relative to the lake root, mtime, size, text.

    Rows are spread over the cluster's cores first, since every job parses each file.
    """
    return spread(spark, _read(spark, table_path(tables_dir, "lake_files"), LAKE_FILES_SCHEMA))


def read_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded attempts against the paged market endpoint."""
    return _read(spark, table_path(tables_dir, "api_pages"), API_PAGES_SCHEMA)
