"""Dashboard and reporting queries over the daily mart and the raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.schemas import MART_COLUMNS

# Dashboard order for the top list: a NULL peak market cap sorts above every value
# (the warehouse's DESC puts NULLs first); ties break on the mart keys so LIMIT is deterministic.
def top_order() -> list:
    return [
        F.col("max_market_cap").desc_nulls_first(),
        F.col("coin_id").asc_nulls_first(),
        F.col("symbol").asc_nulls_first(),
        F.col("name").asc_nulls_first(),
    ]


TOP_COLUMNS = ["snapshot_date", "coin_id", "symbol", "max_market_cap", "total_volume"]


def latest_day(mart: DataFrame) -> DataFrame:
    """Exactly one row: the greatest snapshot_date of the mart, NULL when it is empty."""
    return mart.agg(F.max("snapshot_date").alias("snapshot_date"))


def latest_day_rows(mart: DataFrame, staging: DataFrame | None = None) -> DataFrame:
    """Mart rows of the global latest day; assets without a reading that day are absent.

    The day is a scalar subquery. When the staging rows behind the mart are given,
    the day is read from them (a cheap partial max) and the equality filter on the
    grouping key is pushed below the mart's aggregation, so only that day is aggregated.
    """
    source = staging if staging is not None else mart
    day = source.agg(F.max("snapshot_date")).scalar()
    return mart.where(F.col("snapshot_date") == day).select(*MART_COLUMNS)


def top_market_cap(day_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of the latest day with the highest peak market cap, in dashboard order."""
    return day_rows.orderBy(*top_order()).limit(k).select(*TOP_COLUMNS)


def daily_top_market_cap(mart: DataFrame, k: int = 10) -> DataFrame:
    """For every day, its k first mart rows in dashboard order, with their position.

    The row_number filter lets Spark insert a partial per-date limit before the
    shuffle, so at most k rows per date and map task move.
    """
    w = Window.partitionBy("snapshot_date").orderBy(*top_order())
    ranked = mart.withColumn("position", F.row_number().over(w))
    return ranked.where(F.col("position") <= k).select(
        "snapshot_date",
        F.col("position").cast("int").alias("position"),
        "coin_id",
        "symbol",
        "max_market_cap",
        "total_volume",
    )


def price_history(mart: DataFrame) -> DataFrame:
    """Every mart row, newest day first, then highest average price (NULL first)."""
    return mart.select("snapshot_date", "coin_id", "symbol", "avg_price").orderBy(
        F.col("snapshot_date").desc_nulls_first(), F.col("avg_price").desc_nulls_first()
    )


def market_page(raw: DataFrame, snapshot_at, page: int = 1, per_page: int = 250) -> DataFrame:
    """Page ``page`` of size ``per_page`` of one snapshot by descending market cap.

    Order: market_cap descending with NULLs last, then coin_id. ``position`` is
    1-based over the whole snapshot; past the end the page is empty. Each task
    keeps only its first page*per_page rows before the final merge.
    """
    if page < 1 or per_page < 1:
        raise ValueError("page and per_page must be at least 1")
    order = [F.col("market_cap").desc_nulls_last(), F.col("coin_id").asc_nulls_first()]
    snap = raw.where(F.col("snapshot_at") == F.lit(snapshot_at).cast("timestamp"))
    offset = (page - 1) * per_page
    rows = snap.orderBy(*order).offset(offset).limit(per_page)
    w = Window.orderBy(*order)
    return rows.select(
        (F.row_number().over(w) + F.lit(offset)).cast("bigint").alias("position"),
        "coin_id",
        "symbol",
        "name",
        "current_price",
        "market_cap",
        "total_volume",
        "price_change_percentage_24h",
        "market_cap_rank",
    )


def latest_asset_rows(raw: DataFrame) -> DataFrame:
    """Each asset's stored row at its greatest snapshot_at, as stored."""
    cols = [
        "symbol",
        "name",
        "current_price",
        "market_cap",
        "total_volume",
        "price_change_percentage_24h",
        "market_cap_rank",
        "snapshot_at",
    ]
    last = raw.groupBy("coin_id").agg(F.max_by(F.struct(*cols), F.col("snapshot_at")).alias("r"))
    return last.select("coin_id", *[F.col(f"r.{c}").alias(c) for c in cols])


# Reference SQL (DuckDB). ``{mart}`` is replaced by the mart query.
LATEST_DAY_SQL = "SELECT max(snapshot_date) AS snapshot_date FROM {mart} m"
LATEST_DAY_ROWS_SQL = (
    "SELECT m.* FROM {mart} m WHERE m.snapshot_date = (SELECT max(snapshot_date) FROM {mart} x)"
)
TOP_MARKET_CAP_SQL = (
    "SELECT snapshot_date, coin_id, symbol, max_market_cap, total_volume FROM {mart} m "
    "WHERE m.snapshot_date = (SELECT max(snapshot_date) FROM {mart} x) "
    "ORDER BY max_market_cap DESC NULLS FIRST, coin_id ASC NULLS FIRST, symbol ASC NULLS FIRST, "
    "name ASC NULLS FIRST LIMIT 10"
)
DAILY_TOP_MARKET_CAP_SQL = (
    "SELECT snapshot_date, CAST(position AS INTEGER) AS position, coin_id, symbol, max_market_cap, "
    "total_volume FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY "
    "max_market_cap DESC NULLS FIRST, coin_id ASC NULLS FIRST, symbol ASC NULLS FIRST, "
    "name ASC NULLS FIRST) AS position FROM {mart} m) t WHERE position <= 10"
)
PRICE_HISTORY_SQL = (
    "SELECT snapshot_date, coin_id, symbol, avg_price FROM {mart} m "
    "ORDER BY snapshot_date DESC NULLS FIRST, avg_price DESC NULLS FIRST"
)
LATEST_ASSET_ROWS_SQL = """
SELECT coin_id, symbol, name, current_price, market_cap, total_volume,
       price_change_percentage_24h, market_cap_rank, snapshot_at
FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_at DESC) AS rn
      FROM market_history) t
WHERE rn = 1
"""
