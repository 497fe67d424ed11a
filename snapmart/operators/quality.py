"""Data-quality tests on staging and the mart, plus smoke and freshness checks.

Each test reports a count of failing rows; zero means pass. Counts are single
aggregations, so only a handful of numbers reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique_grain(mart: DataFrame) -> DataFrame:
    """(coin_id, snapshot_date) pairs holding more than one mart row; empty means pass."""
    return (
        mart.groupBy("coin_id", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def _rows(df: DataFrame, rows: list[tuple[str, str, str]], label: str) -> DataFrame:
    """Turn a one-row aggregate into one row per (model, label) with its count."""
    return df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(model).alias("model"), F.lit(name).alias(label), F.col(c).alias("n"))
                    for model, name, c in rows
                ]
            )
        ).alias("r")
    ).select("r.*")


def _null_counts(staging: DataFrame, mart: DataFrame) -> tuple[DataFrame, DataFrame]:
    s = staging.agg(
        F.count_if(F.col("coin_id").isNull()).alias("s_coin"),
        F.count_if(F.col("snapshot_at").isNull()).alias("s_snap"),
    )
    m = mart.agg(
        F.count_if(F.col("coin_id").isNull()).alias("m_coin"),
        F.count_if(F.col("snapshot_date").isNull()).alias("m_date"),
    )
    return s, m


def check_not_null(staging: DataFrame, mart: DataFrame) -> DataFrame:
    """Null counts of the tested key columns: staging coin_id and snapshot_at, mart coin_id and snapshot_date."""
    s, m = _null_counts(staging, mart)
    out = _rows(s, [("staging", "coin_id", "s_coin"), ("staging", "snapshot_at", "s_snap")], "column_name")
    out = out.unionByName(
        _rows(m, [("mart", "coin_id", "m_coin"), ("mart", "snapshot_date", "m_date")], "column_name")
    )
    return out.select("model", "column_name", F.col("n").cast("bigint").alias("null_rows"))


def quality_tests(staging: DataFrame, mart: DataFrame) -> DataFrame:
    """The five data tests with their failing-row counts and pass flags.

    Not-null tests count rows of the model with the column NULL; the unique test
    counts (coin_id, snapshot_date) groups holding more than one mart row.
    """
    s, _ = _null_counts(staging, mart)
    grain = mart.groupBy("coin_id", "snapshot_date").agg(F.count(F.lit(1)).alias("row_count"))
    m = grain.agg(
        F.coalesce(F.sum(F.when(F.col("coin_id").isNull(), F.col("row_count"))), F.lit(0)).alias("m_coin"),
        F.coalesce(F.sum(F.when(F.col("snapshot_date").isNull(), F.col("row_count"))), F.lit(0)).alias("m_date"),
        F.count_if(F.col("row_count") > 1).alias("m_unique"),
    )
    out = _rows(
        s, [("staging", "not_null_coin_id", "s_coin"), ("staging", "not_null_snapshot_at", "s_snap")], "test"
    ).unionByName(
        _rows(
            m,
            [
                ("mart", "not_null_coin_id", "m_coin"),
                ("mart", "not_null_snapshot_date", "m_date"),
                ("mart", "unique_coin_id_snapshot_date", "m_unique"),
            ],
            "test",
        )
    )
    return out.select(
        "model", "test", F.col("n").cast("bigint").alias("failures"), (F.col("n") == 0).alias("passed")
    )


def layer_counts(raw: DataFrame, mart: DataFrame) -> DataFrame:
    """Row counts of the raw table and of the mart, every row counted."""
    return (
        raw.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("raw").alias("layer"), "row_count")
        .unionByName(mart.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("mart").alias("layer"), "row_count"))
    )


def freshness_check(raw: DataFrame, as_of, max_lag_minutes: int = 120) -> DataFrame:
    """Age of the newest loaded snapshot at ``as_of``.

    ``lag_minutes`` is whole minutes from the newest snapshot_at to ``as_of``,
    truncated toward zero (negative when ``as_of`` is earlier). ``stale`` is
    true when the lag exceeds ``max_lag_minutes`` or the table is empty.
    """
    as_of_col = as_of if isinstance(as_of, F.Column) else F.lit(as_of).cast("timestamp")
    latest = raw.agg(
        F.max("snapshot_at").alias("latest_snapshot_at"), F.max("loaded_at").alias("latest_loaded_at")
    )
    diff = F.unix_micros(as_of_col) - F.unix_micros(F.col("latest_snapshot_at"))
    lag = (diff / F.lit(60_000_000)).cast("bigint")
    return latest.select(
        "latest_snapshot_at",
        "latest_loaded_at",
        lag.alias("lag_minutes"),
        F.coalesce(lag > F.lit(max_lag_minutes), F.lit(True)).alias("stale"),
    )


CHECK_UNIQUE_GRAIN_SQL = (
    "SELECT coin_id, snapshot_date, count(*) AS row_count FROM {mart} m "
    "GROUP BY coin_id, snapshot_date HAVING count(*) > 1"
)
CHECK_NOT_NULL_SQL = """
SELECT 'staging' AS model, 'coin_id' AS column_name, count(*) FILTER (WHERE coin_id IS NULL) AS null_rows FROM market_history
UNION ALL SELECT 'staging', 'snapshot_at', count(*) FILTER (WHERE snapshot_at IS NULL) FROM market_history
UNION ALL SELECT 'mart', 'coin_id', count(*) FILTER (WHERE coin_id IS NULL) FROM {mart} m
UNION ALL SELECT 'mart', 'snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL) FROM {mart} m
"""
QUALITY_TESTS_SQL = """
SELECT model, test, failures, failures = 0 AS passed FROM (
SELECT 'staging' AS model, 'not_null_coin_id' AS test, count(*) FILTER (WHERE coin_id IS NULL) AS failures FROM market_history
UNION ALL SELECT 'staging', 'not_null_snapshot_at', count(*) FILTER (WHERE snapshot_at IS NULL) FROM market_history
UNION ALL SELECT 'mart', 'not_null_coin_id', count(*) FILTER (WHERE coin_id IS NULL) FROM {mart} m
UNION ALL SELECT 'mart', 'not_null_snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL) FROM {mart} m
UNION ALL SELECT 'mart', 'unique_coin_id_snapshot_date', count(*) FROM (
  SELECT coin_id, snapshot_date FROM {mart} m GROUP BY coin_id, snapshot_date HAVING count(*) > 1) g
) t
"""
LAYER_COUNTS_SQL = """
SELECT 'raw' AS layer, count(*) AS row_count FROM market_history
UNION ALL SELECT 'mart', count(*) FROM {mart} m
"""
