"""Jobs over the raw history table: staging, the daily mart, dashboards and checks.

Each job takes a SparkSession and the folder holding the tables, reads what it
needs and returns a lazy DataFrame; nothing is collected to the Spark driver
except the one-row scalars a plan needs (the latest day, a snapshot time).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.time import utc_date
from snapmart.operators import history_reports as hr
from snapmart.operators import markets, models, quality, reports, series
from snapmart.session import configure_session
from snapmart.sources.tables import read_market_history


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return read_market_history(spark, tables_dir)


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.staging_market(_raw(spark, tables_dir))


def _mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.daily_metrics(_staging(spark, tables_dir))


def staging_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows of the raw history: raw columns, no source_file, UTC snapshot_date."""
    return _staging(spark, tables_dir)


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily per-asset mart built from the raw history."""
    return _mart(spark, tables_dir)


def daily_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings behind each mart row."""
    return models.daily_reading_counts(_staging(spark, tables_dir))


def latest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest date of the mart (one row)."""
    return reports.latest_day(_mart(spark, tables_dir))


def _latest_day_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows of the history's latest UTC day only.

    The day is one scalar (a partial max over a single column); the rows are then
    selected with a range on snapshot_at, which the Parquet scan uses to skip
    row groups and, on a table partitioned by date, whole partitions.
    """
    raw = _raw(spark, tables_dir)
    day = raw.agg(utc_date(F.max("snapshot_at"))).first()[0]
    if day is None:
        return models.staging_market(raw)
    start = (day - dt.date(1970, 1, 1)).days * 86_400
    in_day = (F.col("snapshot_at") >= F.timestamp_seconds(F.lit(start))) & (
        F.col("snapshot_at") < F.timestamp_seconds(F.lit(start + 86_400))
    )
    return models.staging_market(raw.where(in_day))


def latest_day_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows of the global latest day."""
    staging = _latest_day_staging(spark, tables_dir)
    return reports.latest_day_rows(models.daily_metrics(staging), staging)


def top_market_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard top 10 of the latest day by peak market cap."""
    staging = _latest_day_staging(spark, tables_dir)
    return reports.top_market_cap(reports.latest_day_rows(models.daily_metrics(staging), staging))


def daily_top_market_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 by peak market cap for every day."""
    return reports.daily_top_market_cap(_mart(spark, tables_dir))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard price history, newest day first."""
    return reports.price_history(_mart(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the tested key columns of staging and mart."""
    staging = _staging(spark, tables_dir)
    return quality.check_not_null(staging, models.daily_metrics(staging))


def check_unique_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(coin_id, snapshot_date) pairs with more than one mart row."""
    return quality.check_unique_grain(_mart(spark, tables_dir))


def quality_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five data tests with failing-row counts and pass flags."""
    staging = _staging(spark, tables_dir)
    return quality.quality_tests(staging, models.daily_metrics(staging))


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of raw and of the mart built from it."""
    raw = _raw(spark, tables_dir)
    return quality.layer_counts(raw, models.daily_metrics(models.staging_market(raw)))


def latest_asset_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's newest stored reading."""
    return reports.latest_asset_rows(_raw(spark, tables_dir))


def asset_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(symbol, name) pairs of assets that carried more than one."""
    return hr.asset_renames(_raw(spark, tables_dir))


def daily_distinct_assets_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct assets per UTC day."""
    return hr.daily_distinct_assets_approx(_raw(spark, tables_dir))


def snapshot_gaps(spark: SparkSession, tables_dir: str, min_assets: int = 2) -> DataFrame:
    """Hours of the history's span without a full snapshot."""
    return hr.snapshot_gaps(_raw(spark, tables_dir), min_assets)


def snapshot_asset_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot time: rows, missing measures and source files."""
    return hr.snapshot_asset_counts(_raw(spark, tables_dir))


def rank_drift(spark: SparkSession, tables_dir: str, min_assets: int = 2) -> DataFrame:
    """Rows whose stored rank differs from their rank by market cap within their snapshot."""
    return hr.rank_drift(_raw(spark, tables_dir), min_assets)


def coin_listing_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset: first and last snapshot, counts and distinct names."""
    return hr.coin_listing_spans(_raw(spark, tables_dir))


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing price, volume and change per asset and day, and the move since the previous close."""
    return series.daily_kpis(_raw(spark, tables_dir))


def hourly_price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A price for every hour of each asset's span, carried over hours without a reading."""
    return series.hourly_price_series(_raw(spark, tables_dir))


def market_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, leader, risers and fallers of every full snapshot."""
    return markets.market_overview(_raw(spark, tables_dir))


def asset_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every asset's names and symbols with their periods."""
    return markets.asset_versions(_raw(spark, tables_dir))


def asset_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility, deepest fall and beta of every asset over its whole history."""
    return markets.asset_risk(markets.hourly_returns(hourly_price_series(spark, tables_dir)))


def asset_peers(spark: SparkSession, tables_dir: str, peers: int = 5, min_hours: int = 24) -> DataFrame:
    """For every asset, the others whose hourly returns move most like its own."""
    return markets.asset_peers(markets.hourly_returns(hourly_price_series(spark, tables_dir)), peers, min_hours)


def freshness_check(spark: SparkSession, tables_dir: str, as_of=None, max_lag_minutes: int = 120) -> DataFrame:
    """Age of the newest snapshot at ``as_of`` (default: the newest load time in the table)."""
    raw = _raw(spark, tables_dir)
    if as_of is None:
        as_of = raw.agg(F.max("loaded_at")).scalar()
    return quality.freshness_check(raw, as_of, max_lag_minutes)


def market_page(spark: SparkSession, tables_dir: str, snapshot_at=None, page: int = 1, per_page: int = 250) -> DataFrame:
    """Page ``page`` of one snapshot by descending market cap (default: the newest snapshot)."""
    raw = _raw(spark, tables_dir)
    if snapshot_at is None:
        snapshot_at = raw.agg(F.max("snapshot_at")).scalar()
    return reports.market_page(raw, snapshot_at, page, per_page)


def _with_mart(sql: str) -> str:
    return sql.replace("{mart}", f"({models.DAILY_METRICS_SQL})")


# Reference SQL (DuckDB) of each job, over a view named market_history.
STAGING_MARKET_SQL = models.STAGING_MARKET_SQL
DAILY_METRICS_SQL = models.DAILY_METRICS_SQL
DAILY_READING_COUNTS_SQL = models.DAILY_READING_COUNTS_SQL
LATEST_DAY_SQL = _with_mart(reports.LATEST_DAY_SQL)
LATEST_DAY_ROWS_SQL = _with_mart(reports.LATEST_DAY_ROWS_SQL)
TOP_MARKET_CAP_SQL = _with_mart(reports.TOP_MARKET_CAP_SQL)
DAILY_TOP_MARKET_CAP_SQL = _with_mart(reports.DAILY_TOP_MARKET_CAP_SQL)
PRICE_HISTORY_SQL = _with_mart(reports.PRICE_HISTORY_SQL)
LATEST_ASSET_ROWS_SQL = reports.LATEST_ASSET_ROWS_SQL
CHECK_NOT_NULL_SQL = _with_mart(quality.CHECK_NOT_NULL_SQL)
CHECK_UNIQUE_GRAIN_SQL = _with_mart(quality.CHECK_UNIQUE_GRAIN_SQL)
QUALITY_TESTS_SQL = _with_mart(quality.QUALITY_TESTS_SQL)
LAYER_COUNTS_SQL = _with_mart(quality.LAYER_COUNTS_SQL)
ASSET_RENAMES_SQL = hr.ASSET_RENAMES_SQL
SNAPSHOT_ASSET_COUNTS_SQL = hr.SNAPSHOT_ASSET_COUNTS_SQL
COIN_LISTING_SPANS_SQL = hr.COIN_LISTING_SPANS_SQL
RANK_DRIFT_SQL = hr.RANK_DRIFT_SQL
DAILY_DISTINCT_ASSETS_SQL = hr.DAILY_DISTINCT_ASSETS_SQL
SNAPSHOT_GAPS_SQL = hr.SNAPSHOT_GAPS_SQL
DAILY_KPIS_SQL = series.DAILY_KPIS_SQL
HOURLY_PRICE_SERIES_SQL = series.HOURLY_PRICE_SERIES_SQL
MARKET_OVERVIEW_SQL = markets.MARKET_OVERVIEW_SQL
ASSET_VERSIONS_SQL = markets.ASSET_VERSIONS_SQL
ASSET_RISK_SQL = markets.ASSET_RISK_SQL.replace("{series}", HOURLY_PRICE_SERIES_SQL)
ASSET_PEERS_SQL = markets.ASSET_PEERS_SQL.replace("{series}", HOURLY_PRICE_SERIES_SQL)
# With their default parameters: as of the newest load time; page 1 of 250 of the newest snapshot.
FRESHNESS_CHECK_SQL = """
SELECT max(snapshot_at) AS latest_snapshot_at, max(loaded_at) AS latest_loaded_at,
       CAST(trunc((epoch_us(max(loaded_at)) - epoch_us(max(snapshot_at))) / 60000000.0) AS BIGINT) AS lag_minutes,
       coalesce(trunc((epoch_us(max(loaded_at)) - epoch_us(max(snapshot_at))) / 60000000.0) > 120, true) AS stale
FROM market_history
"""
MARKET_PAGE_SQL = """
SELECT position, coin_id, symbol, name, current_price, market_cap, total_volume,
       price_change_percentage_24h, market_cap_rank
FROM (SELECT CAST(row_number() OVER (ORDER BY market_cap DESC NULLS LAST, coin_id ASC) AS BIGINT) AS position, *
      FROM market_history WHERE snapshot_at = (SELECT max(snapshot_at) FROM market_history)) t
WHERE position BETWEEN 1 AND 250
"""
