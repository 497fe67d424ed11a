"""Monitoring reports over the raw history: renames, listing spans, snapshot health.

Every report pre-aggregates on a fine key before it groups on a coarse one, so
the hot asset polled every few seconds is reduced by map-side partial
aggregation and never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.time import MICROS_PER_HOUR, utc_date, utc_hour_start

BLOCK_HOURS = 1024


def asset_renames(raw: DataFrame) -> DataFrame:
    """One row per (symbol, name) pair of every asset that carried more than one pair.

    Pairs compare exactly, NULL being a value of its own, so a one-off trailing
    space or case change is a pair too. ``first_seen``/``last_seen`` bound the
    snapshots holding the pair and ``snapshots`` counts its rows.
    """
    pairs = raw.groupBy("coin_id", "symbol", "name").agg(
        F.min("snapshot_at").alias("first_seen"),
        F.max("snapshot_at").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    # After the pair aggregation an asset holds a handful of rows, so counting
    # them per asset is cheap even for the hottest asset.
    w = Window.partitionBy("coin_id")
    return (
        pairs.withColumn("pairs", F.count(F.lit(1)).over(w))
        .where(F.col("pairs") > 1)
        .select("coin_id", "symbol", "name", "first_seen", "last_seen", "snapshots")
    )


def daily_distinct_assets_approx(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct coin_id per UTC day (HyperLogLog++), as a double.

    Each task keeps one fixed-size sketch per day, so the shuffle carries a few
    kilobytes per day whatever the row count.
    """
    return raw.groupBy(utc_date("snapshot_at").alias("snapshot_date")).agg(
        F.approx_count_distinct("coin_id", rsd=relative_error).cast("double").alias("assets")
    )


def full_snapshots(raw: DataFrame, min_assets: int = 2) -> DataFrame:
    """The values of snapshot_at that at least ``min_assets`` assets share."""
    assets = raw.select("snapshot_at", "coin_id").distinct().groupBy("snapshot_at").agg(F.count(F.lit(1)).alias("assets"))
    return assets.where(F.col("assets") >= min_assets).select("snapshot_at")


def full_snapshot_hours(raw: DataFrame, min_assets: int = 2) -> DataFrame:
    """Distinct UTC hour starts holding a full snapshot."""
    return full_snapshots(raw, min_assets).select(utc_hour_start("snapshot_at").alias("hour")).distinct()


def snapshot_gaps(raw: DataFrame, min_assets: int = 2) -> DataFrame:
    """Hours of the history's span holding no full snapshot.

    A full snapshot is a snapshot_at shared by at least ``min_assets`` distinct
    assets, so solo polls of one asset do not count. The span runs from the hour
    of the earliest to that of the latest full snapshot. ``hours_since_previous``
    counts whole hours back to the previous hour that holds one.

    Each full hour looks back to the one before it within its block of hours, and
    each block's first hour to the last of the block before. Only the blocks, one row
    for six weeks of history, are ordered in one task. Missing hours are then listed
    block by block, so a snapshot with a far-off time makes no huge array.
    """
    full = full_snapshot_hours(raw, min_assets).select(
        F.floor(F.unix_micros("hour") / F.lit(MICROS_PER_HOUR)).alias("h")
    )
    full = full.withColumn("block", F.floor(F.col("h") / F.lit(BLOCK_HOURS)))
    within = full.select(F.lag("h").over(Window.partitionBy("block").orderBy("h")).alias("prev"), "h")
    blocks = full.groupBy("block").agg(F.min("h").alias("h"), F.max("h").alias("last"))
    between = blocks.select(F.lag("last").over(Window.orderBy("block")).alias("prev"), "h")
    gaps = within.unionByName(between).where("h > prev + 1")
    step = F.lit(BLOCK_HOURS).cast("bigint")
    parts = gaps.select("prev", "h", F.explode(F.sequence(F.col("prev") + 1, F.col("h") - 1, step)).alias("start"))
    missing = F.sequence("start", F.least(F.col("start") + step, F.col("h")) - 1)
    return parts.select("prev", F.explode(missing).alias("gap")).select(
        F.timestamp_micros(F.col("gap") * F.lit(MICROS_PER_HOUR)).alias("gap_hour"),
        (F.col("gap") - F.col("prev")).cast("int").alias("hours_since_previous"),
    )


def snapshot_asset_counts(raw: DataFrame) -> DataFrame:
    """Per snapshot_at: rows, rows lacking price or market cap, zero caps and distinct source files."""
    return raw.groupBy("snapshot_at").agg(
        F.count(F.lit(1)).alias("assets"),
        F.count_if(F.col("current_price").isNull()).alias("null_price"),
        F.count_if(F.col("market_cap").isNull()).alias("null_market_cap"),
        F.count_if(F.col("market_cap") == 0).alias("zero_market_cap"),
        F.countDistinct("source_file").alias("files"),
    )


def coin_listing_spans(raw: DataFrame) -> DataFrame:
    """Per asset: first and last snapshot, rows, distinct UTC days and distinct non-null names.

    Rows are first reduced to one per (asset, day, name), which bounds what the
    per-asset step sees by days times names rather than by readings.
    """
    per_day = raw.groupBy("coin_id", utc_date("snapshot_at").alias("d"), "name").agg(
        F.min("snapshot_at").alias("first_seen"),
        F.max("snapshot_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_day.groupBy("coin_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n").cast("bigint").alias("snapshots"),
        F.countDistinct("d").alias("days"),
        F.countDistinct("name").alias("names"),
    )


def rank_drift(raw: DataFrame, min_assets: int = 2) -> DataFrame:
    """Rows whose place in their snapshot by stored rank differs from their place by market cap.

    Within each snapshot_at, rows with a positive market cap get two places: by
    market_cap_rank ascending (unranked last) and by market_cap descending; ties
    share a place. The stored ranks count the whole market, so only the order is
    compared, not the numbers. Snapshots with fewer than ``min_assets`` such rows
    (the solo polls of one asset) are left out. A difference shows ranks that
    moved while the pages of a run were fetched.

    The window is partitioned by snapshot_at: its largest group is one run's
    listing, bounded by the number of listed assets, not by the history's length.
    """
    ranked = raw.where(F.col("market_cap") > 0).select("snapshot_at", "coin_id", "market_cap", "market_cap_rank")
    per_snapshot = Window.partitionBy("snapshot_at")
    scored = ranked.select(
        "*",
        F.rank().over(per_snapshot.orderBy(F.col("market_cap_rank").asc_nulls_last())).cast("int").alias("rank_place"),
        F.rank().over(per_snapshot.orderBy(F.col("market_cap").desc())).cast("int").alias("cap_place"),
        F.count(F.lit(1)).over(per_snapshot).alias("ranked_assets"),
    )
    drift = scored.where((F.col("ranked_assets") >= min_assets) & (F.col("rank_place") != F.col("cap_place")))
    return drift.select(
        "snapshot_at",
        "coin_id",
        "market_cap",
        "market_cap_rank",
        "rank_place",
        "cap_place",
        (F.col("rank_place") - F.col("cap_place")).alias("place_gap"),
    )


# Reference SQL (DuckDB) over a view named market_history.
ASSET_RENAMES_SQL = """
SELECT coin_id, symbol, name, min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen,
       count(*) AS snapshots
FROM market_history
WHERE coin_id IN (SELECT coin_id FROM (SELECT DISTINCT coin_id, symbol, name FROM market_history) p
                  GROUP BY coin_id HAVING count(*) > 1)
GROUP BY coin_id, symbol, name
"""
SNAPSHOT_ASSET_COUNTS_SQL = """
SELECT snapshot_at, count(*) AS assets,
       count(*) FILTER (WHERE current_price IS NULL) AS null_price,
       count(*) FILTER (WHERE market_cap IS NULL) AS null_market_cap,
       count(*) FILTER (WHERE market_cap = 0) AS zero_market_cap,
       count(DISTINCT source_file) AS files
FROM market_history GROUP BY snapshot_at
"""
COIN_LISTING_SPANS_SQL = """
SELECT coin_id, min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen, count(*) AS snapshots,
       count(DISTINCT CAST(timezone('UTC', snapshot_at) AS DATE)) AS days, count(DISTINCT name) AS names
FROM market_history GROUP BY coin_id
"""
DAILY_DISTINCT_ASSETS_SQL = """
SELECT CAST(timezone('UTC', snapshot_at) AS DATE) AS snapshot_date, CAST(count(DISTINCT coin_id) AS DOUBLE) AS assets
FROM market_history GROUP BY 1
"""
SNAPSHOT_GAPS_SQL = """
WITH full_hours AS (
  SELECT DISTINCT date_trunc('hour', timezone('UTC', snapshot_at)) AS h
  FROM market_history GROUP BY snapshot_at HAVING count(DISTINCT coin_id) >= 2),
spine AS (
  SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM full_hours)
SELECT timezone('UTC', s.h) AS gap_hour,
       CAST(date_diff('hour', (SELECT max(f.h) FROM full_hours f WHERE f.h < s.h), s.h) AS INTEGER)
         AS hours_since_previous
FROM spine s WHERE s.h NOT IN (SELECT h FROM full_hours)
"""
RANK_DRIFT_SQL = """
SELECT snapshot_at, coin_id, market_cap, market_cap_rank, rank_place, cap_place, rank_place - cap_place AS place_gap
FROM (SELECT snapshot_at, coin_id, market_cap, market_cap_rank,
             CAST(rank() OVER (PARTITION BY snapshot_at ORDER BY market_cap_rank ASC NULLS LAST) AS INTEGER) AS rank_place,
             CAST(rank() OVER (PARTITION BY snapshot_at ORDER BY market_cap DESC) AS INTEGER) AS cap_place,
             count(*) OVER (PARTITION BY snapshot_at) AS ranked_assets
      FROM market_history WHERE market_cap > 0) t
WHERE ranked_assets >= 2 AND rank_place <> cap_place
"""
