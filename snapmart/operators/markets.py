"""The market as a whole, the names of its assets over time, and how assets move, alone and together.

Everything is reduced by partial aggregation before any ordered window: readings to days
or hours, so that an asset polled every few seconds is no bigger than another.
"""

from __future__ import annotations

from itertools import count
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.time import MICROS_PER_HOUR, utc_date

BLOCK = 256  # assets whose returns are compared at once with those of as many others
DEALT = 6  # tasks that each asset goes to, however many assets there are: one more than a prime
GROUP_ASSETS, GROUP_RETURNS = 1 << 11, 1 << 24  # about what a task holds on average at most; beyond that there are more tasks


def market_overview(raw: DataFrame) -> DataFrame:
    """Totals of every full snapshot, its leading asset and how many assets rose and fell.

    A snapshot is full when it holds two assets or more. The leader has the greatest market cap, the
    least id among equal ones; ``dominance_pct`` is its share of the total, NULL when that is 0.
    """
    cap, change = F.col("market_cap"), F.col("price_change_percentage_24h")
    totals = raw.groupBy("snapshot_at").agg(
        F.count(F.lit(1)).alias("assets"),
        F.sum("market_cap").cast("decimal(38,18)").alias("total_market_cap"),
        F.sum("total_volume").cast("decimal(38,18)").alias("total_volume"),
        F.min(F.when(cap.isNotNull(), F.struct((-cap).alias("below"), "coin_id"))).alias("first"),
        F.count_if(change > 0).alias("risers"),
        F.count_if(change < 0).alias("fallers"),
        (F.min("coin_id") < F.max("coin_id")).alias("full"),
    )
    share = F.try_divide(-100 * F.col("first.below").cast("double"), F.col("total_market_cap").cast("double"))
    return totals.where("full").select("snapshot_at", "assets", "total_market_cap", "total_volume", F.col("first.coin_id").alias("leader"), share.alias("dominance_pct"), "risers", "fallers")


def asset_versions(raw: DataFrame) -> DataFrame:
    """The names and symbols of every asset over time: one row per version, valid until the next one.

    Outer spaces and a symbol's case make no version. A reading that lacks its name or
    symbol takes both from the last complete one before it, else from the next. Runs of equal
    names are first found within each day; only these runs are ordered over an asset's whole history.
    """
    name, symbol = F.trim("name"), F.lower(F.trim("symbol"))
    named = F.when(name.isNotNull() & symbol.isNotNull(), F.struct(symbol.alias("symbol"), name.alias("name")))
    readings = raw.select("coin_id", "snapshot_at", utc_date("snapshot_at").alias("day"), named.alias("named"))

    def runs(rows: DataFrame, keys: list[str], at: str, named, n) -> DataFrame:
        """Number the unbroken runs of equal names in the order of ``at``, and sum each up."""
        order = Window.partitionBy(*keys).orderBy(at)
        filled = rows.withColumn("named", named)
        changed = filled.withColumn("new", F.when(F.row_number().over(order) == 1, 1).otherwise((~F.col("named").eqNullSafe(F.lag("named").over(order))).cast("int")))
        numbered = changed.withColumn("version", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
        return numbered.groupBy(*keys, "version").agg(F.first("named").alias("named"), F.min(at).alias("valid_from"), F.sum(n).alias("readings"))

    so_far = lambda keys, at: Window.partitionBy(*keys).orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    onwards = Window.partitionBy("coin_id").orderBy("valid_from").rowsBetween(0, Window.unboundedFollowing)
    days = runs(readings, ["coin_id", "day"], "snapshot_at", F.last("named", True).over(so_far(["coin_id", "day"], "snapshot_at")), F.lit(1)).drop("version")
    known = F.coalesce(F.last("named", True).over(so_far(["coin_id"], "valid_from")), F.first("named", True).over(onwards))
    versions = runs(days, ["coin_id"], "valid_from", known, F.col("readings"))
    following = F.lead("valid_from").over(Window.partitionBy("coin_id").orderBy("version"))
    return versions.select("coin_id", "version", "named.symbol", "named.name", "valid_from", following.alias("valid_to"), "readings")


def hourly_returns(series: DataFrame) -> DataFrame:
    """The hourly price series with each hour's return; NULL in an asset's first hour and after a price of 0."""
    price = F.col("price").cast("double")
    before = F.lag(price).over(Window.partitionBy("coin_id").orderBy("hour"))
    return series.select("coin_id", "hour", price.alias("price"), (F.try_divide(price, before) - 1).alias("r"))


def asset_risk(returns: DataFrame) -> DataFrame:
    """Volatility, deepest fall and sensitivity to the market of every asset, from its hourly returns.

    The market's return in an hour is the plain mean of all assets' returns.
    """
    peak = F.max("price").over(Window.partitionBy("coin_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0))
    market = returns.groupBy("hour").agg(F.avg("r").alias("m"))
    both = returns.withColumn("peak", peak).join(market, "hour")
    m = F.when(F.col("r").isNotNull(), F.col("m"))
    figures = both.groupBy("coin_id").agg(
        F.count("r").alias("hours"),
        F.stddev_samp("r").alias("volatility"),
        F.max(F.when(F.col("peak") > 0, 100 * (F.col("peak") - F.col("price")) / F.col("peak"))).alias("max_drawdown_pct"),
        F.covar_samp("r", "m").alias("_with_market"),
        F.var_samp(m).alias("_market"),
        (F.min(m) < F.max(m)).alias("_moved"),
    )
    beta = F.when(F.col("_moved") & (F.col("hours") > 1), F.try_divide("_with_market", "_market"))
    return figures.select("coin_id", "hours", F.when(F.col("hours") > 1, F.col("volatility")).alias("volatility"), "max_drawdown_pct", beta.alias("beta"))


def correlations(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's correlation of each row of x with each of y over the columns that both have, and how many these are.

    Sums over common columns are matrix products. Where they leave too few digits of a
    variance, it is measured again on the columns themselves; constant rows have no correlation.
    """
    has_x, has_y = (~np.isnan(a) for a in (x, y))
    x0, y0, mx, my = np.nan_to_num(x), np.nan_to_num(y), has_x.astype(float), has_y.astype(float)
    n = mx @ my.T
    with np.errstate(invalid="ignore", divide="ignore"):
        sx, sy, xx, yy = x0 @ my.T, mx @ y0.T, (x0**2) @ my.T, mx @ (y0**2).T
        vx, vy = xx - sx**2 / n, yy - sy**2 / n
        out = (x0 @ y0.T - sx * sy / n) / np.sqrt(vx * vy)
    for i, j in zip(*np.nonzero((n > 1) & ((vx < 1e-4 * xx) | (vy < 1e-4 * yy) | (vx <= 0) | (vy <= 0)))):
        common = has_x[i] & has_y[j]
        a, b = x[i, common], y[j, common]
        a, b = a - a.mean() if np.ptp(a) else a * 0, b - b.mean() if np.ptp(b) else b * 0
        size = np.sqrt((a @ a) * (b @ b))
        out[i, j] = a @ b / size if size else np.nan
    return np.round(np.clip(out, -1, 1), 9) + 0.0, n.astype(int)


def group_pairs(rows: DataFrame) -> DataFrame:
    """Each asset's row once for every task that it goes to, so that any two assets meet.

    Assets are dealt into a square of fields whose side is a prime. A task, ``slope`` and ``line``, gets
    the fields of one line: those that climb by ``slope`` from one column to the next, starting again at
    the bottom, or all of one column ``x``, which is ``upright``. Two fields of different columns are on
    one climbing line only, so these tasks compare assets of different columns, and upright ones all.
    """
    assets, hours = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("h")), F.lit(0))).first()
    tasks = max(DEALT, -(-assets // GROUP_ASSETS), -(-hours // GROUP_RETURNS))
    side = next(n for n in count(tasks - 1) if all(n % k for k in range(2, isqrt(n) + 1)))
    field = F.pmod(F.xxhash64("coin_id"), F.lit(side * side)).cast("int")
    x, y, slope = F.col("x"), F.floor(field / side).cast("int"), F.col("slope")
    placed = rows.withColumn("x", field % side).withColumn("y", y).withColumn("slope", F.explode(F.sequence(F.lit(0), F.lit(side))))
    line = F.when(slope == side, x).otherwise(F.pmod(F.col("y") - slope * x, F.lit(side)))
    return placed.withColumn("line", line).withColumn("upright", slope == side).drop("y")


def asset_peers(returns: DataFrame, peers: int = 5, min_hours: int = 24) -> DataFrame:
    """For every asset, those whose hourly returns correlate most with its own over their common hours.

    Every pair of assets counts. Any two meet in one task, which passes on only the best of each
    asset, so no pair is ever a row.
    """
    hour = (F.unix_micros("hour") / F.lit(MICROS_PER_HOUR)).cast("int")
    by_asset = returns.where("r IS NOT NULL").groupBy("coin_id").agg(F.sort_array(F.collect_list(F.struct(hour.alias("h"), "r"))).alias("s"))
    rows = by_asset.select("coin_id", F.col("s.h").alias("h"), F.col("s.r").alias("r")).checkpoint()
    pairs = group_pairs(rows)

    def best(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("coin_id", ignore_index=True)
        first, last = min(h[0] for h in pdf["h"]), max(h[-1] for h in pdf["h"])
        x = np.full((len(pdf), last - first + 1), np.nan)
        for row, h, r in zip(x, pdf["h"], pdf["r"]):
            row[np.asarray(h) - first] = r
        found, hours = np.zeros((len(x), len(x))), np.zeros((len(x), len(x)), np.int32)
        for a in range(0, len(x), BLOCK):
            for b in range(a, len(x), BLOCK):
                for out, some in zip((found, hours), correlations(x[a : a + BLOCK], x[b : b + BLOCK])):
                    some = np.triu(some, 1) + np.triu(some, 1).T if a == b else some
                    out[a : a + BLOCK, b : b + BLOCK], out[b : b + BLOCK, a : a + BLOCK] = some, some.T
        column = pdf["x"].to_numpy()
        out, upright = [], pdf["upright"].iloc[0]
        for i, row in enumerate(found):
            some = np.flatnonzero(~np.isnan(row) & (hours[i] >= min_hours) & (upright | (column != column[i])) & (np.arange(len(row)) != i))
            some = some[np.argsort(-row[some], kind="stable")[:peers]]  # rows are in the order of their ids
            out += [(pdf["coin_id"][i], pdf["coin_id"][k], row[k], hours[i, k]) for k in some]
        return pd.DataFrame(out, columns=["coin_id", "peer_id", "correlation", "hours"])

    kept = pairs.groupBy("slope", "line").applyInPandas(best, "coin_id string, peer_id string, correlation double, hours bigint")
    position = F.row_number().over(Window.partitionBy("coin_id").orderBy(F.desc("correlation"), "peer_id"))
    return kept.select("coin_id", position.alias("position"), "peer_id", "correlation", "hours").where(F.col("position") <= peers)


# Reference SQL (DuckDB) over a view named market_history.
MARKET_OVERVIEW_SQL = """
WITH s AS (
  SELECT snapshot_at, count(*) AS assets, CAST(sum(market_cap) AS DECIMAL(38,18)) AS total_market_cap,
         CAST(sum(total_volume) AS DECIMAL(38,18)) AS total_volume,
         count(*) FILTER (WHERE price_change_percentage_24h > 0) AS risers,
         count(*) FILTER (WHERE price_change_percentage_24h < 0) AS fallers
  FROM market_history GROUP BY 1 HAVING count(DISTINCT coin_id) > 1),
l AS (
  SELECT snapshot_at, coin_id AS leader, market_cap FROM market_history WHERE market_cap IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_at ORDER BY market_cap DESC, coin_id) = 1)
SELECT s.snapshot_at, assets, total_market_cap, total_volume, leader,
       100 * CAST(market_cap AS DOUBLE) / nullif(CAST(total_market_cap AS DOUBLE), 0) AS dominance_pct, risers, fallers
FROM s LEFT JOIN l USING (snapshot_at)
"""
ASSET_VERSIONS_SQL = """
WITH cleaned AS (
  SELECT coin_id, snapshot_at, CASE WHEN name IS NOT NULL AND symbol IS NOT NULL
         THEN {'symbol': lower(trim(symbol, ' ')), 'name': trim(name, ' ')} END AS v FROM market_history),
filled AS (
  SELECT coin_id, snapshot_at, coalesce(
           last_value(v IGNORE NULLS) OVER (PARTITION BY coin_id ORDER BY snapshot_at ROWS UNBOUNDED PRECEDING),
           first_value(v IGNORE NULLS) OVER (PARTITION BY coin_id ORDER BY snapshot_at ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS v
  FROM cleaned),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w THEN 1 ELSE 0 END AS changed
  FROM filled WINDOW w AS (PARTITION BY coin_id ORDER BY snapshot_at)),
numbered AS (SELECT *, sum(changed) OVER (PARTITION BY coin_id ORDER BY snapshot_at ROWS UNBOUNDED PRECEDING) AS version FROM marked),
versions AS (
  SELECT coin_id, CAST(version AS INTEGER) AS version, any_value(v.symbol) AS symbol, any_value(v.name) AS name,
         min(snapshot_at) AS valid_from, count(*) AS readings
  FROM numbered GROUP BY 1, 2)
SELECT coin_id, version, symbol, name, valid_from,
       lead(valid_from) OVER (PARTITION BY coin_id ORDER BY version) AS valid_to, readings
FROM versions
"""
# {series} is the hourly price series.
_RETURNS_SQL = """
series AS ({series}),
returns AS (
  SELECT coin_id, hour, CAST(price AS DOUBLE) AS price,
         CAST(price AS DOUBLE) / nullif(lag(CAST(price AS DOUBLE)) OVER (PARTITION BY coin_id ORDER BY hour), 0) - 1 AS r
  FROM series)
"""
ASSET_RISK_SQL = f"""
WITH {_RETURNS_SQL},
market AS (SELECT hour, avg(r) AS m FROM returns GROUP BY 1),
peaks AS (SELECT *, max(price) OVER (PARTITION BY coin_id ORDER BY hour ROWS UNBOUNDED PRECEDING) AS peak FROM returns)
SELECT coin_id, count(r) AS hours, stddev_samp(r) AS volatility,
       max(100 * (peak - price) / peak) FILTER (WHERE peak > 0) AS max_drawdown_pct,
       CASE WHEN count(r) > 1 AND min(m) FILTER (WHERE r IS NOT NULL) < max(m) FILTER (WHERE r IS NOT NULL)
            THEN covar_samp(r, m) / var_samp(m) FILTER (WHERE r IS NOT NULL) END AS beta
FROM peaks JOIN market USING (hour) GROUP BY coin_id
"""
ASSET_PEERS_SQL = f"""
WITH {_RETURNS_SQL},
pairs AS (
  SELECT a.coin_id, b.coin_id AS peer_id, round(corr(a.r, b.r), 9) AS correlation, count(*) AS hours
  FROM returns a JOIN returns b ON a.hour = b.hour AND a.coin_id <> b.coin_id
  WHERE a.r IS NOT NULL AND b.r IS NOT NULL GROUP BY 1, 2
  HAVING count(*) >= 24 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT coin_id, CAST(row_number() OVER (PARTITION BY coin_id ORDER BY correlation DESC, peer_id) AS INTEGER) AS position,
       peer_id, correlation, hours
FROM pairs QUALIFY position <= 5
"""
