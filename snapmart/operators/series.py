"""Per-asset series over the raw history: daily closing figures and regular hourly prices.

Readings are first reduced to one row per asset and day, or hour, by partial
aggregation. The ordered windows that follow see those rows only, so the asset
polled every few seconds costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.time import MICROS_PER_HOUR, utc_date

# Closing figure of a day, and the raw column it is the last reading of.
CLOSING_COLUMNS = {
    "symbol": "symbol",
    "name": "name",
    "close_price": "current_price",
    "volume_24h": "total_volume",
    "change_24h": "price_change_percentage_24h",
}


def daily_kpis(raw: DataFrame) -> DataFrame:
    """Closing price, volume and change of every asset and UTC day, and the move since the previous close.

    Each closing figure is the day's last non-null reading of its own column. The
    previous close is that of the latest earlier day that has one, however long ago;
    ``move_pct`` is NULL without one or when it is 0.
    """
    closing = [
        F.max_by(column, F.when(F.col(column).isNotNull(), F.col("snapshot_at"))).alias(name)
        for name, column in CLOSING_COLUMNS.items()
    ]
    days = raw.groupBy("coin_id", utc_date("snapshot_at").alias("snapshot_date")).agg(*closing)
    before = Window.partitionBy("coin_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    close, previous = F.col("close_price").cast("double"), F.col("previous_close").cast("double")
    return days.withColumn("previous_close", F.last("close_price", ignorenulls=True).over(before)).withColumn(
        "move_pct", F.try_divide(F.lit(100) * (close - previous), previous)
    )


def hourly_price_series(raw: DataFrame) -> DataFrame:
    """One price for every UTC hour from an asset's first to its last reading.

    An hour's price is its last non-null reading; an hour without one carries the
    price of the nearest earlier hour, with 0 ``readings``. Assets without any price
    are absent.
    """
    hour = F.floor(F.unix_micros("snapshot_at") / F.lit(MICROS_PER_HOUR))
    priced = (
        raw.where(F.col("current_price").isNotNull())
        .groupBy("coin_id", hour.alias("h"))
        .agg(F.max_by("current_price", "snapshot_at").alias("price"), F.count(F.lit(1)).alias("n"))
    )
    following = F.lead("h").over(Window.partitionBy("coin_id").orderBy("h"))
    spans = priced.withColumn("until", F.coalesce(following - 1, F.col("h")))
    filled = spans.select("coin_id", "h", "price", "n", F.explode(F.sequence("h", "until")).alias("slot"))
    return filled.select(
        "coin_id",
        F.timestamp_micros(F.col("slot") * F.lit(MICROS_PER_HOUR)).alias("hour"),
        "price",
        F.when(F.col("slot") == F.col("h"), F.col("n")).otherwise(0).cast("bigint").alias("readings"),
    )


# Reference SQL (DuckDB) over a view named market_history.
DAILY_KPIS_SQL = """
WITH days AS (
  SELECT coin_id, CAST(timezone('UTC', snapshot_at) AS DATE) AS snapshot_date,
         arg_max(symbol, snapshot_at) FILTER (WHERE symbol IS NOT NULL) AS symbol,
         arg_max(name, snapshot_at) FILTER (WHERE name IS NOT NULL) AS name,
         arg_max(current_price, snapshot_at) FILTER (WHERE current_price IS NOT NULL) AS close_price,
         arg_max(total_volume, snapshot_at) FILTER (WHERE total_volume IS NOT NULL) AS volume_24h,
         arg_max(price_change_percentage_24h, snapshot_at)
           FILTER (WHERE price_change_percentage_24h IS NOT NULL) AS change_24h
  FROM market_history GROUP BY 1, 2),
closes AS (
  SELECT d.*, (SELECT arg_max(p.close_price, p.snapshot_date) FROM days p
               WHERE p.coin_id = d.coin_id AND p.snapshot_date < d.snapshot_date AND p.close_price IS NOT NULL)
         AS previous_close
  FROM days d)
SELECT *, 100 * (CAST(close_price AS DOUBLE) - CAST(previous_close AS DOUBLE))
          / nullif(CAST(previous_close AS DOUBLE), 0) AS move_pct
FROM closes
"""
HOURLY_PRICE_SERIES_SQL = """
WITH priced AS (
  SELECT coin_id, date_trunc('hour', timezone('UTC', snapshot_at)) AS h,
         arg_max(current_price, snapshot_at) AS price, count(*) AS n
  FROM market_history WHERE current_price IS NOT NULL GROUP BY 1, 2),
spine AS (
  SELECT coin_id, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS slot FROM priced GROUP BY coin_id)
SELECT s.coin_id, timezone('UTC', s.slot) AS hour, p.price, CASE WHEN p.h = s.slot THEN p.n ELSE 0 END AS readings
FROM spine s ASOF JOIN priced p ON s.coin_id = p.coin_id AND s.slot >= p.h
"""
