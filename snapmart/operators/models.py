"""Staging view and daily per-asset mart over the raw history.

Staging passes the raw columns through, drops ``source_file`` and adds the UTC
``snapshot_date``. The mart groups staging by (coin_id, symbol, name,
snapshot_date), so a rename or a spelling variant within a day is a group of
its own; all six measures are algebraic and aggregate partially before the
shuffle, so a hot asset with many readings per day never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.time import utc_date
from snapmart.schemas import MART_GRAIN


def staging_market(raw: DataFrame) -> DataFrame:
    """One row per raw row: raw columns unchanged, no source_file, plus the UTC date."""
    return raw.select(
        "coin_id",
        "symbol",
        "name",
        "current_price",
        "market_cap",
        "total_volume",
        "price_change_percentage_24h",
        "market_cap_rank",
        "snapshot_at",
        utc_date("snapshot_at").alias("snapshot_date"),
        "loaded_at",
    )


def daily_metrics(staging: DataFrame) -> DataFrame:
    """Daily metrics per (coin_id, symbol, name, snapshot_date).

    ``avg_price`` and ``avg_price_change_percentage_24h`` are exact means of the
    non-null readings as DECIMAL(38,22); the change is averaged as supplied, not
    recomputed from prices. ``total_volume`` is the sum of the day's readings, so
    it grows with the number of snapshots taken that day: it is not the day's
    traded volume. Every measure is NULL when its group has no non-null value.
    """
    return staging.groupBy(*MART_GRAIN).agg(
        F.avg("current_price").alias("avg_price"),
        F.max("current_price").alias("max_price"),
        F.min("current_price").alias("min_price"),
        F.sum("total_volume").alias("total_volume"),
        F.max("market_cap").alias("max_market_cap"),
        F.avg("price_change_percentage_24h").alias("avg_price_change_percentage_24h"),
    )


def daily_reading_counts(staging: DataFrame) -> DataFrame:
    """Readings behind each mart row: all rows, rows with a price, rows with a volume."""
    return staging.groupBy(*MART_GRAIN).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("current_price").alias("price_readings"),
        F.count("total_volume").alias("volume_readings"),
    )


def _exact_mean_duckdb(col: str) -> str:
    """DuckDB text of an exact mean rounded half up to 22 places as DECIMAL(38,22).

    DuckDB's own decimal average is a DOUBLE, so the sum is taken as a scaled
    integer and divided with integer arithmetic.
    """
    total = f"CAST(sum({col}) AS DECIMAL(38,18))"
    scaled = (
        f"(CAST(trunc({total}) AS HUGEINT) * CAST(1000000000000000000 AS HUGEINT) "
        f"+ CAST(({total} - trunc({total})) * 1000000000000000000 AS HUGEINT))"
    )
    n = f"count({col})"
    q = (
        f"(sign({scaled}) * ((2 * abs({scaled}) * 10000 + {n}) // (2 * {n})))"
    )
    raw_digits = f"CAST(abs({q}) AS VARCHAR)"
    digits = f"lpad({raw_digits}, CAST(greatest(length({raw_digits}), 23) AS INTEGER), '0')"
    text = (
        f"(CASE WHEN {q} < 0 THEN '-' ELSE '' END || left({digits}, length({digits}) - 22) "
        f"|| '.' || right({digits}, 22))"
    )
    return f"CASE WHEN {n} = 0 THEN NULL ELSE CAST({text} AS DECIMAL(38,22)) END"


# Reference SQL (DuckDB) for the staging view and the mart over a view named market_history.
STAGING_MARKET_SQL = """
SELECT coin_id, symbol, name, current_price, market_cap, total_volume,
       price_change_percentage_24h, market_cap_rank, snapshot_at,
       CAST(timezone('UTC', snapshot_at) AS DATE) AS snapshot_date, loaded_at
FROM market_history
"""

DAILY_METRICS_SQL = f"""
SELECT coin_id, symbol, name, snapshot_date,
       {_exact_mean_duckdb('current_price')} AS avg_price,
       max(current_price) AS max_price,
       min(current_price) AS min_price,
       sum(total_volume) AS total_volume,
       max(market_cap) AS max_market_cap,
       {_exact_mean_duckdb('price_change_percentage_24h')} AS avg_price_change_percentage_24h
FROM ({STAGING_MARKET_SQL}) stg
GROUP BY coin_id, symbol, name, snapshot_date
"""

DAILY_READING_COUNTS_SQL = f"""
SELECT coin_id, symbol, name, snapshot_date,
       count(*) AS readings, count(current_price) AS price_readings,
       count(total_volume) AS volume_readings
FROM ({STAGING_MARKET_SQL}) stg
GROUP BY coin_id, symbol, name, snapshot_date
"""
