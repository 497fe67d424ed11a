"""Jobs over the landed lake: listing, validation, typed records and lake health reports.

Each job takes a SparkSession and the folder holding the tables and returns a
lazy DataFrame. The lake arrives as a whole-file listing (``lake_files``); every
file is parsed once per job, in the task that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.operators import lake, run_monitor
from snapmart.operators.warehouse import judged_files
from snapmart.session import configure_session, scratch_dir
from snapmart.sources.tables import read_api_pages, read_lake_files, read_market_history


def _scanned(spark: SparkSession, tables_dir: str, keep_content: bool = True) -> DataFrame:
    configure_session(spark)
    return lake.lake_scan(read_lake_files(spark, tables_dir), keep_content=keep_content)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.parsed_files(_scanned(spark, tables_dir))


def _ok(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.ok_files(_parsed(spark, tables_dir))


def lake_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot files of the lake; fails when there is none."""
    return lake.require_files(_scanned(spark, tables_dir, keep_content=False))


def envelope_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation status of every snapshot file."""
    return lake.envelope_validation(_parsed(spark, tables_dir))


def envelope_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope times of valid files as UTC instants with date and hour."""
    return lake.envelope_times(_ok(spark, tables_dir))


def flatten_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per record of every valid file."""
    return lake.flatten_records(_ok(spark, tables_dir))


def typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record values that cannot take their column type, and unparseable envelope times."""
    return lake.typed_records(_ok(spark, tables_dir))


def load_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid file: null keys, bad values, accepted."""
    return lake.load_constraints(_ok(spark, tables_dir))


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid file: records read and the stated record count."""
    return lake.load_summary(_ok(spark, tables_dir))


def batch_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys occurring more than once among valid lake records, with the upsert's winner."""
    return lake.batch_duplicate_keys(lake.flatten_records(_ok(spark, tables_dir)))


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the newest run in the newest date and hour folder."""
    return lake.latest_snapshot(lake.require_files(_scanned(spark, tables_dir)))


def lake_partition_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid files foldered under another UTC date or hour than their envelope time."""
    return lake.lake_partition_mismatch(_ok(spark, tables_dir))


def late_landings(spark: SparkSession, tables_dir: str, threshold_minutes: int = 60) -> DataFrame:
    """Valid files that landed more than ``threshold_minutes`` after their envelope time."""
    return lake.late_landings(_ok(spark, tables_dir), threshold_minutes)


def lake_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and hour folder: files, bytes, valid files, records and landing times."""
    return lake.lake_inventory(_parsed(spark, tables_dir))


def record_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of lake records by JSON type, with record and file counts."""
    return lake.record_field_profile(_ok(spark, tables_dir))


def lake_archive(spark: SparkSession, tables_dir: str, archive_root: str | None = None) -> DataFrame:
    """Compact the lake into a table of whole records by date; returns that table.

    ``records`` holds every record of the valid files, in few files per date;
    ``other_files`` holds the remaining snapshot files whole, with their status. Both go
    to a new folder, or one that must not hold them yet. The lake stays as it is.
    """
    root = archive_root or scratch_dir(spark, "lake-archive")
    parsed = _parsed(spark, tables_dir)
    records = lake.whole_records(lake.ok_files(parsed))
    records.hint("rebalance", "snapshot_date").write.partitionBy("snapshot_date").parquet(f"{root}/records")
    others = parsed.where(F.col("status") != lake.STATUS_OK)
    others.select("file_path", "status", "modified_at", "content").write.parquet(f"{root}/other_files")
    return spark.read.schema(records.schema).parquet(f"{root}/records").select(*records.columns)


def _stored_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per lake file they name, the root spelling removed.

    Rows are counted per stored spelling first, so the hot asset's many rows
    reduce map-side before the shuffle.
    """
    raw = read_market_history(spark, tables_dir)
    per_spelling = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    return per_spelling.select(lake.lake_relative_path(F.col("source_file")).alias("file_path"), "n").groupBy(
        "file_path"
    ).agg(F.sum("n").cast("bigint").alias("raw_rows"))


def unloaded_lake_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lake files that no raw row names as its source."""
    ok = _ok(spark, tables_dir)
    named = _stored_sources(spark, tables_dir).select("file_path")
    return ok.join(named, "file_path", "left_anti").select(
        "file_path",
        "ingestion_date",
        "ingestion_hour",
        "modified_at",
        F.size("data").cast("bigint").alias("records"),
    )


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid lake file: records, distinct ids, raw rows naming it and how many are missing."""
    per_file = _ok(spark, tables_dir).select(
        "file_path", F.size("data").cast("bigint").alias("records"), lake.distinct_ids(F.col("data")).cast("bigint").alias("distinct_keys")
    )
    out = per_file.join(_stored_sources(spark, tables_dir), "file_path", "left")
    distinct_keys = F.col("distinct_keys")
    raw_rows = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "file_path",
        "records",
        distinct_keys.alias("distinct_keys"),
        raw_rows.alias("raw_rows"),
        F.greatest(distinct_keys - raw_rows, F.lit(0)).cast("bigint").alias("missing"),
    )


def hourly_run_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour from the first to the last that anything is known of: requests, files, loads and a state."""
    judged = judged_files(_parsed(spark, tables_dir)).select("ingestion_date", "ingestion_hour", "reason")
    return run_monitor.hourly_run_monitor(read_api_pages(spark, tables_dir), judged, read_market_history(spark, tables_dir))
