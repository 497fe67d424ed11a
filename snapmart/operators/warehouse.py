"""The warehouse layers on storage: raw history, quarantine, staging view, daily mart and test results.

Raw and the mart are tables stored by UTC date (:class:`snapmart.sources.dated_table.DatedTable`).
The key (coin_id, snapshot_at) always falls inside one date, so an upsert rewrites only
the dates its batch touches: stored rows of those dates without a batch row are kept, and
batch rows replace or add rows. A load shows all at once, when its last row is written; one
that fails or stops before leaves the table as it was, and can simply start again.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapmart.functions.time import utc_date
from snapmart.operators import lake, models, quality
from snapmart.schemas import KEY_COLUMNS, MART_COLUMNS, RAW_COLUMNS, RAW_DDL
from snapmart.sources.dated_table import DATE_COLUMN, DatedTable

log = logging.getLogger(__name__)

# Stored beside raw's own columns: the place in its file of a row that came in by a stream, and the date.
RAW_STORED_DDL = f"{RAW_DDL}, record_pos INT, {DATE_COLUMN} DATE"
STAGING_VIEW = "stg_market"
# Mart columns in table order; the partition column comes last in a partitioned table.
MART_DDL = (
    "coin_id STRING, symbol STRING, name STRING, avg_price DECIMAL(38,22), max_price DECIMAL(38,18), "
    "min_price DECIMAL(38,18), total_volume DECIMAL(38,18), max_market_cap DECIMAL(38,18), "
    "avg_price_change_percentage_24h DECIMAL(38,22), snapshot_date DATE"
)

REASON_NULL_KEY = "null_key"
REASON_BAD_VALUE = "bad_value"

# Payload columns an upsert replaces, nulls included.
PAYLOAD = [c for c in RAW_COLUMNS if c not in ("coin_id", "snapshot_at", "source_file", "loaded_at")]


class LoadRejectedError(RuntimeError):
    """A load was refused before anything was written; the message names the files."""


def load_clock(at: dt.datetime | None = None) -> dt.datetime:
    """The instant a load stamps on every row it writes, captured once per run (UTC, microseconds)."""
    t = at or dt.datetime.now(dt.timezone.utc)
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc)


class TableExistsError(RuntimeError):
    """The catalog has another table of a name that a layer should get."""


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one warehouse: raw, quarantine, mart and data-test results."""

    root: str

    @property
    def raw(self) -> DatedTable:
        return DatedTable(f"{self.root}/raw/market_history", RAW_STORED_DDL)

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/raw/quarantine"

    @property
    def mart(self) -> DatedTable:
        return DatedTable(f"{self.root}/analytics/daily_metrics", MART_DDL)

    @property
    def tests_path(self) -> str:
        return f"{self.root}/analytics/quality_tests"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.root}/_stream_checkpoints"


# ---------------------------------------------------------------------------- raw


def read_written(spark: SparkSession, schema: StructType | str, path: str) -> DataFrame:
    """A table of the warehouse; one that nothing has been written to yet is empty. Other errors pass through."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def create_raw(history: DataFrame, wh: Warehouse) -> None:
    """Write a raw history (columns as the raw table) as the warehouse's raw table, replacing it."""
    wh.raw.replace(_stored_rows(history), touched_dates(history), whole=True)


def _stored_rows(rows: DataFrame) -> DataFrame:
    pos = F.col("record_pos") if "record_pos" in rows.columns else F.lit(None)
    return rows.select(*RAW_COLUMNS, pos.cast("int").alias("record_pos"), utc_date("snapshot_at").alias(DATE_COLUMN))


def read_raw(spark: SparkSession, wh: Warehouse, dates: list | None = None) -> DataFrame:
    """The stored raw table, or only some of its snapshot dates; columns as the raw table."""
    return wh.raw.read(spark, dates).select(*RAW_COLUMNS)


def last_wins(batch: DataFrame) -> DataFrame:
    """One batch row per (coin_id, snapshot_at): greatest source_file, then greatest record_pos.

    Written as a max over a struct led by (source_file, record_pos), which is unique,
    so the payload is carried but never compared. It aggregates partially before the
    shuffle, so a key repeated across many files never gathers in one task.
    """
    keyed = batch.where(F.col("coin_id").isNotNull() & F.col("snapshot_at").isNotNull())
    best = keyed.groupBy(*KEY_COLUMNS).agg(F.max(F.struct("source_file", "record_pos", *PAYLOAD)).alias("w"))
    return best.select(*KEY_COLUMNS, "w.source_file", *[F.col(f"w.{c}").alias(c) for c in PAYLOAD])


def keep_greatest(rows: DataFrame, keys: list[str], rank: list[str], carry: list[str]) -> DataFrame:
    """One row per key: the row greatest by the ``rank`` columns in order, NULLs lowest.

    The choice is a max over a struct led by the rank columns, so it aggregates
    partially before the shuffle and a hot key never gathers in one task.
    """
    best = rows.groupBy(*keys).agg(F.max(F.struct(*rank, *carry)).alias("w"))
    return best.select(*keys, *[F.col(f"w.{c}").alias(c) for c in rank + carry])


def touched_dates(rows: DataFrame) -> list:
    """Distinct UTC snapshot dates of some rows: one value per calendar day, so bounded."""
    return sorted(r[0] for r in rows.select(utc_date("snapshot_at").alias("d")).distinct().collect())


def upsert_changes(winners: DataFrame, stored: DataFrame) -> DataFrame:
    """What an upsert of the batch's winning rows would insert, or change in which columns.

    Numbers compare by value and text exactly; NULL equals only NULL. A row that differs
    in nothing but its source file or load time is left out.
    """
    old = stored.select(*KEY_COLUMNS, F.struct(*PAYLOAD).alias("old"))
    differing = [F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in PAYLOAD]
    insert = F.col("old").isNull()
    changes = winners.join(old, KEY_COLUMNS, "left").select(
        *KEY_COLUMNS,
        F.when(insert, F.lit("insert")).otherwise(F.lit("update")).alias("action"),
        F.when(insert, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differing))).alias("changed_columns"),
        "source_file",
    )
    return changes.where("action = 'insert' OR size(changed_columns) > 0").dropDuplicates(KEY_COLUMNS)


@dataclass
class UpsertResult:
    dates: list
    rows: int


def upsert(spark: SparkSession, wh: Warehouse, batch: DataFrame, loaded_at: dt.datetime) -> UpsertResult:
    """Upsert typed records (flatten_records' columns) into raw; the last occurrence replaces the row.

    The batch must already be accepted: every file whole, no null key, no bad value.
    Returns the touched dates and the number of distinct keys written.
    """
    return put_rows(spark, wh, last_wins(batch), loaded_at)


def put_rows(spark: SparkSession, wh: Warehouse, rows: DataFrame, loaded_at: dt.datetime, ordered: bool = False) -> UpsertResult:
    """Put rows with distinct keys into raw, in place of stored rows with these keys; only their dates are rewritten.

    With ``ordered``, rows carry ``record_pos`` and leave a stored row alone that came from a
    greater (source_file, record_pos) in an earlier ordered load, so that the order of loads plays no part.
    """
    rows = rows.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))
    winners = _stored_rows(rows if ordered else rows.drop("record_pos")).checkpoint()
    counts = dict(winners.groupBy(DATE_COLUMN).count().collect())
    if not counts:
        return UpsertResult([], 0)
    stored = wh.raw.read(spark, counts)
    if ordered:
        rank = lambda t: F.struct(F.col(f"{t}.source_file"), F.col(f"{t}.record_pos"))
        newer = F.expr(" AND ".join(f"old.{c} = new.{c}" for c in KEY_COLUMNS)) & F.col("old.record_pos").isNotNull() & (rank("old") > rank("new"))
        winners = winners.alias("new").join(stored.alias("old"), newer, "left_anti")
    kept = stored.join(winners.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti")
    wh.raw.replace(kept.unionByName(winners), counts)
    log.info("upserted %d keys into %d snapshot dates of %s", sum(counts.values()), len(counts), wh.raw.path)
    return UpsertResult(sorted(counts), sum(counts.values()))


# ---------------------------------------------------------------------- acceptance


def judged_files(parsed: DataFrame) -> DataFrame:
    """Parsed files with the reason for which each is rejected, NULL for an accepted one.

    The reason is the validation status when it is not 'ok', else 'null_key' when a
    record lacks its key, else 'bad_value' when a value cannot take its type. All of it
    is found within the file's own row. Only rejected files keep their text.
    """
    null_keys, bad_values = lake.file_checks(F.col("data"), lake.snapshot_instant(F.col("ingested_at_utc")))
    reason = (
        F.when(F.col("status") != lake.STATUS_OK, F.col("status"))
        .when(null_keys > 0, F.lit(REASON_NULL_KEY))
        .when(bad_values > 0, F.lit(REASON_BAD_VALUE))
    )
    return parsed.withColumn("reason", reason).withColumn("content", F.when(F.col("reason").isNotNull(), F.col("content")))


def accepted_files(judged: DataFrame) -> DataFrame:
    return lake.ok_files(judged.where(F.col("reason").isNull()))


QUARANTINE_DDL = "file_path STRING, reason STRING, modified_at TIMESTAMP, content STRING, job STRING, batch_id BIGINT"


def quarantine(judged: DataFrame, wh: Warehouse, job: str, batch_id: int) -> None:
    """Set the rejected files aside, whole, with their reason.

    Every job and batch has a folder of its own, so a batch that runs again replaces
    what it wrote, and nothing else.
    """
    rejected = judged.where(F.col("reason").isNotNull()).select("file_path", "reason", "modified_at", "content")
    rejected.write.mode("overwrite").parquet(f"{wh.quarantine_path}/job={job}/batch_id={batch_id}")


def read_quarantine(spark: SparkSession, wh: Warehouse, job: str | None = None) -> DataFrame:
    df = read_written(spark, QUARANTINE_DDL, wh.quarantine_path)
    return df if job is None else df.where(F.col("job") == job)


def require_accepted(judged: DataFrame, what: str) -> None:
    """Fail, naming every rejected file, when there is any; nothing is written then.

    Only for loads of one run's or one named file, whose rejected files are few.
    """
    rejected = judged.where(F.col("reason").isNotNull()).select("file_path", "reason").orderBy("file_path").collect()
    if rejected:
        listed = ", ".join(f"{r.file_path} ({r.reason})" for r in rejected)
        raise LoadRejectedError(f"{what}: rejected files {listed}; nothing was loaded")


def report_input(parsed_ok: DataFrame, wh: Warehouse, run: int) -> DataFrame:
    """Write the loader's per-file report (path and input records, repeats included) and log its totals.

    The report is a table in the warehouse, one row per file; only its two
    totals reach the Spark driver. A run that starts again replaces its own part of it.
    """
    report = parsed_ok.select(
        F.col("file_path").alias("source_file"), F.size("data").cast("bigint").alias("record_count")
    )
    path = f"{wh.root}/reports/load_summary/run={run}"
    report.write.mode("overwrite").parquet(path)
    totals = report.sparkSession.read.schema(report.schema).parquet(path).agg(F.count(F.lit(1)).alias("files"), F.sum("record_count").alias("records")).first()
    log.info("loading %s input records from %s files (per-file report in %s)", totals.records, totals.files, path)
    return report


# --------------------------------------------------------------------------- mart


def publish_staging(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Create or replace the staging view over the stored raw table."""
    staging = models.staging_market(read_raw(spark, wh))
    staging.createOrReplaceTempView(STAGING_VIEW)
    return staging


def _mart_rows(spark: SparkSession, wh: Warehouse, dates: list | None = None) -> DataFrame:
    return models.daily_metrics(models.staging_market(read_raw(spark, wh, dates))).select(*MART_COLUMNS)


def refresh_mart(spark: SparkSession, wh: Warehouse) -> None:
    """Rebuild the whole mart from raw; dates no longer in raw vanish."""
    wh.mart.replace(_mart_rows(spark, wh), wh.raw.places(spark), whole=True)


def refresh_mart_dates(spark: SparkSession, wh: Warehouse, dates: list) -> None:
    """Recompute the mart rows of some dates from raw and rewrite only those dates; dates without raw rows are passed over."""
    stored = sorted(set(dates) & set(wh.raw.places(spark)))
    if stored:
        wh.mart.replace(_mart_rows(spark, wh, stored), stored)


def read_mart(spark: SparkSession, wh: Warehouse, dates: list | None = None) -> DataFrame:
    return wh.mart.read(spark, dates).select(*MART_COLUMNS)


def run_quality_tests(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Run the five data tests on staging and the stored mart and write their results."""
    staging = models.staging_market(read_raw(spark, wh))
    results = quality.quality_tests(staging, read_mart(spark, wh))
    results.write.mode("overwrite").parquet(wh.tests_path)
    return spark.read.parquet(wh.tests_path)


# ------------------------------------------------------------------------ catalog


def register_tables(
    spark: SparkSession, wh: Warehouse, raw_db: str = "raw", staging_db: str = "staging", mart_db: str = "analytics"
) -> None:
    """Name the warehouse's layers in the session catalog: raw and the mart as external tables, staging as a view.

    What is missing is created. The tables point at the warehouse's folders, so dropping them
    later leaves the data in place. Run it again after a load: each date then points at its
    present content. Fails, before anything is created, if other tables have those names.
    """
    tables = [(f"{raw_db}.market_history", wh.raw), (f"{mart_db}.daily_metrics", wh.mart)]
    for name, table in tables:
        _require_own(spark, name, table.path)
    for db in (raw_db, staging_db, mart_db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    for name, table in tables:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet PARTITIONED BY ({DATE_COLUMN}) LOCATION '{table.path}'")
        _point_partitions(spark, name, table)
    columns = ", ".join(c for c in RAW_COLUMNS if c not in ("source_file", "loaded_at"))
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {staging_db}.{STAGING_VIEW} AS SELECT {columns}, {DATE_COLUMN}, loaded_at "
        f"FROM {raw_db}.market_history"
    )


def _point_partitions(spark: SparkSession, name: str, table: DatedTable) -> None:
    """Give each date of a catalog table its present folder."""
    part = lambda day: f"PARTITION ({DATE_COLUMN} = DATE'{day}')"
    places = table.places(spark)
    known = {dt.date.fromisoformat(r.partition.split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    new = [f"{part(day)} LOCATION '{table.folder(day, place)}'" for day, place in places.items() if day not in known]
    if new:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(new)}")
    for day in sorted(known & set(places)):
        spark.sql(f"ALTER TABLE {name} {part(day)} SET LOCATION '{table.folder(day, places[day])}'")
    spark.catalog.refreshTable(name)


def list_layers(spark: SparkSession, raw_db: str = "raw", staging_db: str = "staging", mart_db: str = "analytics") -> DataFrame:
    """What the catalog shows of each layer: one row per column, with the layer's kind and number of rows."""
    stored_only = {"record_pos", DATE_COLUMN}
    relations = {"raw": f"{raw_db}.market_history", "staging": f"{staging_db}.{STAGING_VIEW}", "analytics": f"{mart_db}.daily_metrics"}
    rows = []
    for layer, name in relations.items():
        kind = "view" if spark.catalog.getTable(name).tableType == "VIEW" else "table"
        table = spark.table(name)
        n = table.count()
        rows += [(layer, f.name, f.dataType.simpleString(), kind, n) for f in table.schema if layer != "raw" or f.name not in stored_only]
    return spark.createDataFrame(rows, "layer string, column_name string, data_type string, kind string, row_count bigint")


def _require_own(spark: SparkSession, name: str, path: str) -> None:
    """Fail when a table of that name exists and lies elsewhere; it is someone else's and stays as it is."""
    if not spark.catalog.tableExists(name):
        return
    rows = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    plain = lambda x: (x or "").removeprefix("file:").replace("//", "/").rstrip("/")
    if plain(rows.get("Location")) != plain(path):
        raise TableExistsError(f"{name} already exists at {rows.get('Location')}, not at {path}; it was left as it is")
