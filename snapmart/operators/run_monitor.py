"""Every hourly run followed from its requests through the lake to the raw history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.time import MICROS_PER_HOUR, utc_hour_start
from snapmart.operators import pages
from snapmart.operators.history_reports import full_snapshots

COUNTS = ["pages_requested", "pages_failed", "files_landed", "files_rejected", "full_snapshots"]


def hourly_run_monitor(api_pages: DataFrame, judged_files: DataFrame, raw: DataFrame, currency: str = pages.DEFAULT_CURRENCY) -> DataFrame:
    """One row per UTC hour, without gaps, with what was requested, landed and loaded, and a state to alert on.

    'not_loaded': files landed, but raw has no full snapshot; 'missing': nothing at all;
    'incomplete': loaded, but a page failed or a file was rejected; else 'complete'. Files
    whose folders name no valid date and hour are left out.
    """
    outcome = pages.page_retry_outcome(api_pages.where(F.col("vs_currency") == F.lit(currency)))
    folder_hour = F.when(F.col("ingestion_hour").rlike("^[0-9]{1,2}$"), F.col("ingestion_hour").cast("int"))
    landed = judged_files.withColumn("h", folder_hour).where("ingestion_date IS NOT NULL AND h BETWEEN 0 AND 23")
    start = F.timestamp_micros((F.unix_date("ingestion_date").cast("long") * 24 + F.col("h")) * F.lit(MICROS_PER_HOUR))
    one = F.lit(1)
    events = [
        outcome.select(utc_hour_start("run_at").alias("hour"), one.alias("pages_requested"), (~F.col("succeeded")).cast("int").alias("pages_failed")),
        landed.select(start.alias("hour"), one.alias("files_landed"), F.col("reason").isNotNull().cast("int").alias("files_rejected")),
        full_snapshots(raw).select(utc_hour_start("snapshot_at").alias("hour"), one.alias("full_snapshots")),
        raw.select(utc_hour_start("snapshot_at").alias("hour")).distinct(),
    ]
    all_events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), events)
    hours = all_events.groupBy("hour").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS])
    span = hours.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first IS NOT NULL")
    every = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    filled = every.join(hours, "hour", "left").select("hour", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS])
    state = (
        F.when((F.col("full_snapshots") == 0) & (F.col("files_landed") > 0), "not_loaded")
        .when(F.col("full_snapshots") == 0, "missing")
        .when((F.col("pages_failed") > 0) | (F.col("files_rejected") > 0), "incomplete")
        .otherwise("complete")
    )
    return filled.withColumn("state", state)
