"""Loader runs: lake files into the raw history, then the staging view, mart and data tests.

Each job loads into the warehouse it is given, so runs build on each other. Without
one it builds a warehouse under a fresh folder in the cluster's shared checkpoint
directory and starts raw from the stored history table. It returns what it wrote,
read back from storage. ``load_clock`` is captured once
per run and stamped on every row written; pass it to make a run repeatable.

The lake listing is parsed once per run and checkpointed, so validation,
constraint checks, quarantine and the upsert all read the same parsed files and
a lost executor recomputes nothing upstream of the checkpoint.
"""

from __future__ import annotations

import datetime as dt
from itertools import count, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.operators import lake
from snapmart.operators import warehouse as W
from snapmart.session import configure_session, scratch_dir
from snapmart.sources.lake_files import Folder, hour_folders, list_files, read_files
from snapmart.sources.tables import read_lake_files, read_market_history, table_path


def new_warehouse(spark: SparkSession, tables_dir: str) -> W.Warehouse:
    """A warehouse in a new shared folder whose raw table starts as the stored history."""
    configure_session(spark)
    wh = W.Warehouse(scratch_dir(spark, "warehouse"))
    W.create_raw(read_market_history(spark, tables_dir), wh)
    return wh


def opened(spark: SparkSession, tables_dir: str, warehouse: str | W.Warehouse | None) -> W.Warehouse:
    """The warehouse at a folder, as it stands, or a new one when none is given."""
    if warehouse is None:
        return new_warehouse(spark, tables_dir)
    configure_session(spark)
    return W.Warehouse(warehouse) if isinstance(warehouse, str) else warehouse


def _scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.lake_scan(read_lake_files(spark, tables_dir), keep_content=True)


def load_files(
    spark: SparkSession, wh: W.Warehouse, scanned: DataFrame, loaded_at: dt.datetime, quarantine_rejected: bool
) -> tuple[W.UpsertResult, DataFrame]:
    """Load the accepted files among ``scanned`` into raw; returns the upsert result and all files with their reasons.

    With ``quarantine_rejected`` the rejected files are set aside, whole, in the
    quarantine table; otherwise any rejection fails the run before anything is written.
    """
    judged = W.judged_files(lake.parsed_files(scanned)).checkpoint()
    return _load_judged(spark, wh, judged, loaded_at, quarantine_rejected), judged


def _load_judged(spark: SparkSession, wh: W.Warehouse, judged: DataFrame, loaded_at: dt.datetime, quarantine_rejected: bool) -> W.UpsertResult:
    run = int(loaded_at.timestamp() * 1_000_000)
    if quarantine_rejected:
        W.quarantine(judged, wh, "load", run)
    else:
        W.require_accepted(judged, "load")
    accepted = W.accepted_files(judged)
    W.report_input(accepted, wh, run)
    return W.upsert(spark, wh, lake.flatten_records(accepted), loaded_at)


def raw_upsert(spark: SparkSession, tables_dir: str, loaded_at: dt.datetime | None = None, warehouse: str | W.Warehouse | None = None) -> DataFrame:
    """Upsert every acceptable lake file into the raw history; returns the whole raw table.

    Rejected files are set aside whole in the quarantine table and load nothing.
    """
    wh = opened(spark, tables_dir, warehouse)
    load_files(spark, wh, _scan(spark, tables_dir), W.load_clock(loaded_at), quarantine_rejected=True)
    return W.read_raw(spark, wh)


def load_preview(spark: SparkSession, tables_dir: str, warehouse: str | W.Warehouse | None = None) -> DataFrame:
    """Dry run of :func:`raw_upsert`: the raw rows it would insert or change, and in which columns.

    Raw is the given warehouse's table, or the stored history; it is not written. Only
    its rows within the batch's time span are read.
    """
    configure_session(spark)
    stored = read_market_history(spark, tables_dir) if warehouse is None else W.read_raw(spark, opened(spark, tables_dir, warehouse))
    accepted = W.accepted_files(W.judged_files(lake.parsed_files(_scan(spark, tables_dir))))
    path = scratch_dir(spark, "preview")
    W.last_wins(lake.flatten_records(accepted)).write.parquet(path)
    winners = spark.read.parquet(path)
    span = winners.agg(F.unix_micros(F.min("snapshot_at")), F.unix_micros(F.max("snapshot_at"))).first()
    first, last = (F.timestamp_micros(F.lit(t).cast("bigint")) for t in span)
    return W.upsert_changes(winners, stored.where(F.col("snapshot_at").between(first, last)))


def quarantine_load(spark: SparkSession, tables_dir: str, loaded_at: dt.datetime | None = None, warehouse: str | W.Warehouse | None = None) -> DataFrame:
    """Load the acceptable lake files into raw; returns each file this run rejected with its reason."""
    wh = opened(spark, tables_dir, warehouse)
    _, judged = load_files(spark, wh, _scan(spark, tables_dir), W.load_clock(loaded_at), quarantine_rejected=True)
    return judged.where("reason IS NOT NULL").select("file_path", "reason")


def load_latest_snapshot(spark: SparkSession, tables_dir: str, loaded_at: dt.datetime | None = None, warehouse: str | W.Warehouse | None = None) -> DataFrame:
    """The default loader run: load the newest run's files; fails when one of them is rejected.

    Only the chosen files count; earlier snapshots that were never loaded stay missing.
    """
    wh = opened(spark, tables_dir, warehouse)
    scanned = lake.require_files(_scan(spark, tables_dir))
    chosen = lake.latest_snapshot(scanned).select("file_path")
    load_files(
        spark, wh, scanned.join(chosen, "file_path", "left_semi"), W.load_clock(loaded_at), quarantine_rejected=False
    )
    return W.read_raw(spark, wh)


def _newest_files(spark: SparkSession, lake_root: str) -> DataFrame:
    """The snapshot files of the lake's newest date and hour folder that has any; older folders are not even listed."""

    def age(folder: Folder) -> tuple:
        try:
            return dt.date.fromisoformat(folder.ingestion_date), folder.ingestion_hour
        except ValueError:  # like a missing date
            return dt.date.min, folder.ingestion_hour

    for _, same in groupby(sorted(hour_folders(spark, lake_root), key=age, reverse=True), key=age):
        listed = list_files(spark, lake_root, [f.path for f in same]).checkpoint()
        if not lake.lake_scan(listed).isEmpty():
            return lake.lake_scan(read_files(spark, lake_root, listed), keep_content=True).checkpoint()
    raise lake.EmptyLakeError(f"no snapshot files found in {lake_root}")


def load_newest_folder(spark: SparkSession, lake_root: str, warehouse: str | W.Warehouse, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The default loader run on a lake folder: load its newest snapshot, whole or not at all.

    Returns one row per file of that snapshot: ``status`` is 'loaded', the reason for which a file
    was refused, or 'held_back' for a good one beside a refused one; ``records`` is the length
    of a loaded file's ``data``, and ``raw_rows`` the raw rows that now name it as their source.
    """
    configure_session(spark)
    wh = W.Warehouse(warehouse) if isinstance(warehouse, str) else warehouse
    files = _newest_files(spark, lake_root)
    chosen = files.join(lake.latest_snapshot(files).select("file_path"), "file_path", "left_semi")
    judged = W.judged_files(lake.parsed_files(chosen)).checkpoint()
    refused = not judged.where("reason IS NOT NULL").isEmpty()
    if not refused:
        W.upsert(spark, wh, lake.flatten_records(W.accepted_files(judged)), W.load_clock(loaded_at))
    rows = W.read_raw(spark, wh).groupBy(F.col("source_file").alias("file_path")).agg(F.count(F.lit(1)).alias("raw_rows"))
    return judged.join(rows, "file_path", "left").select(
        "file_path",
        F.coalesce("reason", F.lit("held_back" if refused else "loaded")).alias("status"),
        (F.lit(None) if refused else F.size("data")).cast("bigint").alias("records"),
        F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
    )


def named_file(lake_files: DataFrame, file_path: str) -> DataFrame:
    """One lake file by its path, whatever its name or folder, shaped like a scanned file."""
    hit = lake_files.where(F.col("file_path") == F.lit(file_path))
    name = F.regexp_extract(F.col("file_path"), r"([^/]*)$", 1)
    return hit.select(
        "file_path", "ingestion_date", "ingestion_hour", name.alias("file_name"), "modified_at", "size_bytes", "content"
    )


def load_named_file(
    spark: SparkSession, tables_dir: str, file_path: str | None = None, loaded_at: dt.datetime | None = None, warehouse: str | W.Warehouse | None = None
) -> DataFrame:
    """Load one named lake file; fails when it is unknown or rejected, leaving raw unchanged.

    Without a path, the lake's oldest snapshot file that no raw row names is loaded,
    the usual case of a late or skipped run.
    """
    configure_session(spark)
    files = read_lake_files(spark, tables_dir)
    if file_path is None:
        file_path = _oldest_unloaded(spark, tables_dir)
    one = named_file(files, file_path)
    if one.isEmpty():
        raise W.LoadRejectedError(f"load: no lake file {file_path}")
    wh = opened(spark, tables_dir, warehouse)
    load_files(spark, wh, one, W.load_clock(loaded_at), quarantine_rejected=False)
    return W.read_raw(spark, wh)


def _oldest_unloaded(spark: SparkSession, tables_dir: str) -> str:
    from snapmart.plans.lake import unloaded_lake_files

    row = unloaded_lake_files(spark, tables_dir).orderBy("ingestion_date", "ingestion_hour", "file_path").first()
    if row is None:
        raise W.LoadRejectedError("load: every valid lake file is already loaded")
    return row.file_path


def mart_refresh(spark: SparkSession, tables_dir: str, warehouse: str | W.Warehouse | None = None) -> DataFrame:
    """Publish the staging view and rebuild the whole mart from raw; returns the written mart."""
    wh = opened(spark, tables_dir, warehouse)
    W.publish_staging(spark, wh)
    W.refresh_mart(spark, wh)
    return W.read_mart(spark, wh)


def mart_incremental_refresh(spark: SparkSession, tables_dir: str, loaded_at: dt.datetime | None = None, warehouse: str | W.Warehouse | None = None) -> DataFrame:
    """Load all acceptable files, then recompute only the mart dates the load touched; returns those rows."""
    wh = opened(spark, tables_dir, warehouse)
    W.refresh_mart(spark, wh)
    result, _ = load_files(spark, wh, _scan(spark, tables_dir), W.load_clock(loaded_at), quarantine_rejected=True)
    W.refresh_mart_dates(spark, wh, result.dates)
    return W.read_mart(spark, wh, result.dates)


def end_to_end_refresh(
    spark: SparkSession, tables_dir: str, loaded_at: dt.datetime | None = None, warehouse: str | W.Warehouse | None = None, catalog: bool = False
) -> DataFrame:
    """The manual full cycle: quarantine-load the lake, publish staging, rebuild the mart, run the tests.

    Steps run in this order and a failing step raises, so later ones never run.
    Returns the written mart. With ``catalog`` the layers also get names in the session
    catalog; the run fails if other tables have those names.
    """
    wh = opened(spark, tables_dir, warehouse)
    load_files(spark, wh, _scan(spark, tables_dir), W.load_clock(loaded_at), quarantine_rejected=True)
    W.publish_staging(spark, wh)
    W.refresh_mart(spark, wh)
    if catalog:
        W.register_tables(spark, wh)
    W.run_quality_tests(spark, wh)
    return W.read_mart(spark, wh)


def late_files(scanned: DataFrame, history: DataFrame) -> DataFrame:
    """Snapshot files, valid or not, whose envelope time is before the history's newest snapshot and in no stored row.

    The times are stored before any is compared: Spark would move a condition on them to the
    scan, and parse each text there several times, in as few tasks as the listing has splits.
    The history's distinct snapshot times are joined by shuffle (they grow with
    the history), not collected.
    """
    newest = history.agg(F.max("snapshot_at")).scalar()
    if newest is None:
        return scanned.where(F.lit(False)).select("file_path")
    times = lake.envelope_instants(scanned).checkpoint()
    stored_times = history.select("snapshot_at").distinct()
    candidates = times.where(F.col("snapshot_at") < F.lit(newest))
    return candidates.join(stored_times, "snapshot_at", "left_anti").select("file_path")


def backfill_late_files(spark: SparkSession, tables_dir: str, loaded_at: dt.datetime | None = None, warehouse: str | W.Warehouse | None = None) -> DataFrame:
    """Load the late files for snapshot times raw lacks; returns the refreshed mart rows of their dates.

    The dates are those of the accepted files' envelope times, files without records included.
    """
    wh = opened(spark, tables_dir, warehouse)
    scanned = _scan(spark, tables_dir)
    late = late_files(scanned, W.read_raw(spark, wh)).checkpoint()
    chosen = scanned.join(late, "file_path", "left_semi")
    judged = W.judged_files(lake.parsed_files(chosen)).checkpoint().where(F.col("status") == lake.STATUS_OK)
    _load_judged(spark, wh, judged, W.load_clock(loaded_at), quarantine_rejected=True)
    dates = W.touched_dates(W.accepted_files(judged))
    W.refresh_mart_dates(spark, wh, dates)
    return W.read_mart(spark, wh, dates)


def reload_date_range(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date | str | None = None,
    last: dt.date | str | None = None,
    loaded_at: dt.datetime | None = None,
    warehouse: str | W.Warehouse | None = None,
) -> DataFrame:
    """Reload every acceptable lake file of a folder date range (both ends included); returns raw.

    Without a range, the lake's whole folder span is reloaded.
    """
    configure_session(spark)
    scanned = _scan(spark, tables_dir)
    if first is None or last is None:
        span = scanned.agg(F.min("ingestion_date").alias("a"), F.max("ingestion_date").alias("b")).first()
        first, last = first or span.a, last or span.b
    in_range = scanned.where(F.col("ingestion_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    wh = opened(spark, tables_dir, warehouse)
    load_files(spark, wh, in_range, W.load_clock(loaded_at), quarantine_rejected=True)
    return W.read_raw(spark, wh)


def warehouse_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set up the namespaces raw, staging and analytics with a relation each, and list what the catalog shows of them.

    Layers that were set up from the same history before are kept as they are. If the
    session's catalog has those of another one, further ones are created with a number behind their names.
    """
    configure_session(spark)
    source = table_path(tables_dir, "market_history")
    for n in count(1):
        names = [f"{layer}{'' if n == 1 else n}" for layer in ("raw", "staging", "analytics")]
        table = f"{names[0]}.market_history"
        if not spark.catalog.tableExists(table):
            wh = new_warehouse(spark, tables_dir)
            W.refresh_mart(spark, wh)
            W.register_tables(spark, wh, *names)
            spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('source' = '{source}')")
            return W.list_layers(spark, *names)
        if {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get("source") == source:
            return W.list_layers(spark, *names)
