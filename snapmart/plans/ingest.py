"""Ingest jobs: recorded market API pages to lake envelopes, and one scheduled land-and-load cycle.

Each job takes a SparkSession and the folder holding the tables. Jobs that write
the lake or the warehouse do so under new folders in the cluster's shared
checkpoint directory and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.time import utc_format
from snapmart.operators import lake, pages
from snapmart.operators import warehouse as W
from snapmart.plans.load import load_files, opened
from snapmart.session import configure_session, scratch_dir
from snapmart.sources.lake_files import read_lake_dir, write_lake_files
from snapmart.sources.market_api import Transport, fetch_pages, replay
from snapmart.sources.tables import read_api_pages

log = logging.getLogger(__name__)
T = TypeVar("T")

# The scheduled cycle retries a failed step twice, two minutes apart.
STEP_RETRIES = 2
RETRY_DELAY_SECONDS = 120


def _api(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return read_api_pages(spark, tables_dir)


def paged_source(spark: SparkSession, tables_dir: str, currency: str = pages.DEFAULT_CURRENCY) -> DataFrame:
    """One row per requested page with its final response and whether it succeeded."""
    return pages.paged_source(_api(spark, tables_dir), currency)


def response_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every successful page body, kept whole as JSON text."""
    return pages.response_records(pages.paged_source(_api(spark, tables_dir)))


def snapshot_envelopes(spark: SparkSession, tables_dir: str, currency: str = pages.DEFAULT_CURRENCY) -> DataFrame:
    """The envelope document of every page that lands."""
    landed = pages.landed_pages(_api(spark, tables_dir), currency)
    return landed.select("run_at", "page", pages.envelope_text(landed).alias("envelope"))


def lake_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition values, file stamp and lake path of every page that lands."""
    landed = pages.landed_pages(_api(spark, tables_dir))
    return landed.select(
        "run_at",
        "page",
        F.date_format("ingestion_date", "yyyy-MM-dd").alias("ingestion_date"),
        "ingestion_hour",
        "stamp",
        "file_path",
    )


def land_pages(landed: DataFrame, lake_root: str) -> None:
    """Write one envelope file per landed page under the lake root; the files appear when all are written."""
    write_lake_files(landed.select("file_path", pages.envelope_text(landed).alias("content")), lake_root)


def land_market_pages(
    spark: SparkSession, tables_dir: str, currency: str = pages.DEFAULT_CURRENCY, lake_root: str | None = None
) -> DataFrame:
    """Land every successfully fetched page as one envelope file; returns one row per landed page.

    One lake per currency: the default lake root is a new folder named for it.
    """
    api = _api(spark, tables_dir)
    root = lake_root or scratch_dir(spark, f"lake-{currency}")
    landed = pages.landed_pages(api, currency).checkpoint()
    _report_failed_pages(api, currency, root)
    land_pages(landed, root)
    return landed.select(
        "run_at", "page", "file_path", "ingestion_date", "ingestion_hour", "ingested_at_utc", "record_count", "data"
    )


def fetch_and_land(spark: SparkSession, requests: DataFrame, transport: Transport, lake_root: str, currency: str = pages.DEFAULT_CURRENCY, retry_delay: float = RETRY_DELAY_SECONDS) -> DataFrame:
    """Request pages of one currency, retry those that fail, and land the answers in the lake.

    ``requests`` has a row (run_at, vs_currency, page, per_page) for each page. Returns one row per page with the
    number of requests sent, the last status, and what the lake now holds of it: the path and
    the number of records of its file, or NULL for a page that failed for good.
    """
    fetched = fetch_pages(requests, transport, retry_delay=retry_delay).checkpoint()
    _report_failed_pages(fetched, currency, lake_root)
    landed = pages.landed_pages(fetched, currency).checkpoint()
    land_pages(landed, lake_root)
    folders = [r[0] for r in landed.select(F.regexp_extract("file_path", "^(.*)/", 1)).distinct().collect()]
    found = lake.parsed_files(lake.lake_scan(read_lake_dir(spark, lake_root, folders), keep_content=True))
    held = landed.select("run_at", "page", "file_path").join(found.select("file_path", F.size("data").cast("bigint").alias("record_count")), "file_path")
    return fetched.join(held, ["run_at", "page"], "left").select("run_at", "page", F.col("attempt").alias("requests"), "status_code", "file_path", "record_count")


def fetch_and_land_pages(spark: SparkSession, tables_dir: str, currency: str = pages.DEFAULT_CURRENCY, lake_root: str | None = None) -> DataFrame:
    """The ingestion job with recorded answers for the endpoint's: every recorded page is requested again and landed."""
    requests = pages.recorded_requests(_api(spark, tables_dir), currency)
    return fetch_and_land(spark, requests, replay, lake_root or scratch_dir(spark, f"lake-{currency}"), currency, retry_delay=0)


FAILED_PAGES_DDL = "run_at TIMESTAMP, page INT, status_code INT, vs_currency STRING"


def _report_failed_pages(api: DataFrame, currency: str, lake_root: str) -> None:
    """Add every page whose final attempt failed to the report table beside the lake's files."""
    failed = pages.paged_source(api, currency).where(~F.col("ok")).select("run_at", "page", "status_code", F.lit(currency).alias("vs_currency"))
    failed.write.mode("append").parquet(f"{lake_root}/reports/failed_pages")
    log.warning("pages that failed and were not landed are listed in %s/reports/failed_pages", lake_root)


def read_failed_pages(spark: SparkSession, lake_root: str) -> DataFrame:
    """The failed pages reported by all landings in a lake."""
    return W.read_written(spark, FAILED_PAGES_DDL, f"{lake_root}/reports/failed_pages")


def with_retries(step: Callable[[], T], name: str, retries: int = STEP_RETRIES, delay: float = RETRY_DELAY_SECONDS) -> T:
    """Run a step, retrying it after an error; a refused load is final and not retried."""
    for attempt in range(retries + 1):
        try:
            return step()
        except W.LoadRejectedError:
            raise
        except Exception:
            if attempt == retries:
                raise
            log.exception("%s failed (attempt %d); retrying in %s s", name, attempt + 1, delay)
            time.sleep(delay)
    raise AssertionError("unreachable")


def hourly_ingest_load(
    spark: SparkSession,
    tables_dir: str,
    run_at: dt.datetime | None = None,
    loaded_at: dt.datetime | None = None,
    retry_delay: float = RETRY_DELAY_SECONDS,
    warehouse: str | W.Warehouse | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """One scheduled cycle: land run ``run_at``'s pages, then upsert them into raw; returns raw.

    Without ``run_at`` the newest run that asked for ``usd`` pages is taken. Landed files are read back from the
    lake, validated as a whole before anything is written, and loaded with their
    lake paths as source. A run with no landed page fails without writing.
    """
    api = _api(spark, tables_dir)
    if run_at is None:
        run_at = api.where(F.col("vs_currency") == pages.DEFAULT_CURRENCY).agg(F.max("run_at")).scalar()
    attempts = api.where(F.col("run_at") == F.lit(run_at))
    lake_root = lake_root or scratch_dir(spark, "lake-usd")
    _report_failed_pages(attempts, pages.DEFAULT_CURRENCY, lake_root)
    landed = pages.landed_pages(attempts).checkpoint()
    folders = [r[0] for r in landed.select(F.regexp_extract("file_path", "^(.*)/", 1)).distinct().collect()]  # one: a run has one time
    if not folders:
        raise W.LoadRejectedError(f"ingest: no page of run {run_at} landed; nothing was written")
    with_retries(lambda: land_pages(landed, lake_root), "land", delay=retry_delay)
    wh = opened(spark, tables_dir, warehouse)
    clock = W.load_clock(loaded_at)

    def load() -> None:
        files = read_lake_dir(spark, lake_root, folders).join(landed.select("file_path"), "file_path", "left_semi")
        scanned = files.select(
            "file_path",
            "ingestion_date",
            "ingestion_hour",
            F.regexp_extract("file_path", r"([^/]*)$", 1).alias("file_name"),
            "modified_at",
            "size_bytes",
            "content",
        )
        load_files(spark, wh, scanned, clock, quarantine_rejected=False)

    with_retries(load, "load", delay=retry_delay)
    return W.read_raw(spark, wh)


CYCLES_DDL = "run_at TIMESTAMP, loaded BOOLEAN, files BIGINT, rejected_files BIGINT, record_count BIGINT"


def read_cycles(spark: SparkSession, wh: W.Warehouse) -> DataFrame:
    """The cycles that :func:`hourly_cycles` ran on a warehouse, whether each loaded, and its files and records."""
    return W.read_written(spark, CYCLES_DDL, f"{wh.root}/reports/cycles")


def hourly_cycles(
    spark: SparkSession,
    tables_dir: str,
    until: dt.datetime | None = None,
    loaded_at: dt.datetime | None = None,
    warehouse: str | W.Warehouse | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """Catch up on every recorded cycle, up to ``until``, that the warehouse has not run yet; returns raw.

    All cycles are landed, checked and loaded together, so years of hours take as many
    jobs as one. The result is that of running them in order: a cycle without a landed page or
    with a rejected file changes no row, and on equal keys the later cycle wins. Rejected
    files go to quarantine, and every cycle gets a row in the warehouse's report of cycles.
    """
    api = _api(spark, tables_dir)
    if until is not None:
        api = api.where(F.col("run_at") <= F.lit(until))
    wh = opened(spark, tables_dir, warehouse)
    load_cycles(spark, wh, api, W.load_clock(loaded_at), lake_root)
    return W.read_raw(spark, wh)


def load_cycles(spark: SparkSession, wh: W.Warehouse, api: DataFrame, clock: dt.datetime, lake_root: str | None = None) -> None:
    """Land and load the cycles among some page attempts, of the default currency, that the warehouse has not run yet."""
    api = api.where(F.col("vs_currency") == pages.DEFAULT_CURRENCY)
    lake_root = lake_root or f"{wh.root}/lake"
    attempts = api.join(read_cycles(spark, wh).select("run_at"), "run_at", "left_anti")
    cycles = attempts.select("run_at").distinct().checkpoint()
    _report_failed_pages(attempts, pages.DEFAULT_CURRENCY, lake_root)
    landed = pages.landed_pages(attempts).checkpoint()
    # Runs that began at the same instant share file names; the later run's file stays.
    last = landed.groupBy("file_path").agg(F.max("run_at").alias("run_at"))
    land_pages(landed.join(last, ["file_path", "run_at"], "left_semi"), lake_root)

    # The run leads the path while files are loaded, so that later cycles win on equal keys.
    run = utc_format("run_at", "yyyyMMddHHmmssSSSSSS ")
    path = F.substring("file_path", 22, 1 << 30)
    envelope = pages.envelope_text(landed)
    files = landed.select(
        F.concat(run, "file_path").alias("file_path"),
        "ingestion_date",
        "ingestion_hour",
        F.regexp_extract("file_path", r"([^/]*)$", 1).alias("file_name"),
        F.col("run_at").alias("modified_at"),
        F.octet_length(envelope).cast("bigint").alias("size_bytes"),
        envelope.alias("content"),
    )
    judged = W.judged_files(lake.parsed_files(files)).checkpoint()
    W.quarantine(judged.withColumn("file_path", path), wh, "hourly_cycles", int(clock.timestamp() * 1_000_000))
    checked = judged.groupBy(F.col("modified_at").alias("run_at")).agg(
        F.count(F.lit(1)).alias("files"), F.count("reason").alias("rejected_files"), F.sum(F.size("data")).alias("record_count")
    )
    report = cycles.join(checked, "run_at", "left").select(
        "run_at", F.coalesce(F.col("rejected_files") == 0, F.lit(False)).alias("loaded"), "files", "rejected_files", "record_count"
    ).checkpoint()
    loaded = report.where("loaded").select(F.col("run_at").alias("modified_at"))
    accepted = W.accepted_files(judged.join(loaded, "modified_at", "left_semi"))
    winners = W.last_wins(lake.flatten_records(accepted))
    W.put_rows(spark, wh, winners.withColumn("source_file", F.substring("source_file", 22, 1 << 30)), clock)
    report.write.mode("append").parquet(f"{wh.root}/reports/cycles")


def page_fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts with the kind of failure and whether a later retry of the page succeeded."""
    return pages.page_fetch_failures(_api(spark, tables_dir))


def page_retry_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested page: attempts, final status, success, records and request span."""
    return pages.page_retry_outcome(_api(spark, tables_dir))
