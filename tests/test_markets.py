"""Market reports and alerts on small made-up histories with written-out results."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from snapmart.operators import markets
from tests.helpers import rows_of

DAY = dt.datetime(2026, 3, 1)
COLUMNS = "coin_id string, symbol string, name string, current_price decimal(38,18), market_cap decimal(38,18), total_volume decimal(38,18), price_change_percentage_24h decimal(38,18), snapshot_at timestamp"


def history(spark, *rows):
    """Rows (asset, hours after the first day's start, values by column)."""
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    full = [{"coin_id": coin, "snapshot_at": DAY + dt.timedelta(hours=at)} | values for coin, at, values in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in full], COLUMNS)


def test_overview(spark):
    cap = lambda n, change=None: {"market_cap": n and Decimal(n), "price_change_percentage_24h": change and Decimal(change)}
    raw = history(spark, ("b", 0, cap(60, 1)), ("a", 0, cap(60, -2)), ("c", 0, cap(None, 3)), ("a", 1, cap(5)), ("a", 2, cap(None)), ("b", 2, cap(None)))
    got = {r.snapshot_at.hour: r for r in markets.market_overview(raw).collect()}
    assert set(got) == {0, 2}  # one asset alone is no snapshot of the market
    assert (got[0].assets, got[0].total_market_cap, got[0].total_volume, got[0].leader, got[0].dominance_pct, got[0].risers, got[0].fallers) == (3, 120, None, "a", 50, 2, 1)
    assert (got[2].total_market_cap, got[2].leader, got[2].dominance_pct) == (None, None, None)


def test_versions_across_days(spark):
    named = lambda symbol, name: {"symbol": symbol, "name": name}
    raw = history(
        spark,
        ("a", 1, named(None, "Old")), ("a", 5, named("OLD", " Old ")), ("a", 30, named("old", None)), ("a", 50, named("new", "New")), ("a", 51, named("new", "New")), ("a", 80, named("old", "Old")),
        ("b", 3, {}), ("b", 70, {}),
    )
    at = lambda hours: DAY + dt.timedelta(hours=hours)
    want = [("a", 1, "old", "Old", at(1), at(50), 3), ("a", 2, "new", "New", at(50), at(80), 2), ("a", 3, "old", "Old", at(80), None, 1), ("b", 1, None, None, at(3), None, 2)]
    assert [tuple(r) for r in markets.asset_versions(raw).orderBy("coin_id", "version").collect()] == want


def test_correlations_over_common_columns():
    rng = np.random.default_rng(1)
    x, y = rng.normal(0.5, 1e-4, (12, 200)), rng.normal(-3, 1, (9, 200))
    x[rng.random(x.shape) < 0.3], y[rng.random(y.shape) < 0.3] = np.nan, np.nan
    x[0], y[1, :] = 0.1, 0
    y[2] = x[2] * 3 + 1
    found, hours = markets.correlations(x, y)
    for i in range(12):
        for j in range(9):
            common = ~np.isnan(x[i]) & ~np.isnan(y[j])
            a, b = x[i, common], y[j, common]
            assert hours[i, j] == common.sum()
            if np.ptp(a) and np.ptp(b):
                assert found[i, j] == pytest.approx(np.corrcoef(a, b)[0, 1], abs=2e-9)
            else:
                assert np.isnan(found[i, j])


def test_peers_in_several_blocks_equal_those_in_one(spark, small_dir, monkeypatch):
    from snapmart.plans import history as plans

    one = rows_of(plans.asset_peers(spark, small_dir))
    monkeypatch.setattr(markets, "BLOCK", 7)
    assert one and rows_of(plans.asset_peers(spark, small_dir)) == one


def test_more_assets_do_not_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(markets, "BLOCK", 2)
    sent = lambda n: markets.group_pairs(spark.range(n).selectExpr("string(id) AS coin_id", "array(1, 2) AS h", "array(0.5D, 0.1D) AS r")).groupBy("coin_id").count().collect()
    assert {r["count"] for r in sent(10)} == {r["count"] for r in sent(1000)} == {markets.DEALT}
    monkeypatch.setattr(markets, "GROUP_ASSETS", 50)  # a task's memory has its limit
    assert {r["count"] for r in sent(1000)} == {20}


def test_any_two_assets_are_compared_in_one_task(spark):
    rows = markets.group_pairs(spark.range(150).selectExpr("string(id) AS coin_id", "array(1, 2) AS h", "array(0.5D, 0.1D) AS r")).collect()
    tasks: dict = {}
    for r in rows:
        tasks.setdefault((r.slope, r.line), []).append(r)
    pairs = [(a.coin_id, b.coin_id) for some in tasks.values() for a in some for b in some if a.coin_id < b.coin_id and (a.upright or a.x != b.x)]
    assert len(pairs) == len(set(pairs)) == 150 * 149 // 2
    assert len(rows) == 6 * 150 and max(map(len, tasks.values())) < 60


def test_peers_of_returns_with_gaps_and_repeated_hours(spark):
    """Made-up returns: each asset lacks some hours, and one has an hour twice."""
    rng = np.random.default_rng(4)
    x = rng.normal(0, 1, (3, 60))[rng.integers(0, 3, 12)] + rng.normal(0, 1, (12, 60))
    x[rng.random(x.shape) < 0.3] = np.nan
    rows = [(f"a{i:02d}", DAY + dt.timedelta(hours=h), float(r)) for i, row in enumerate(x) for h, r in enumerate(row) if not np.isnan(r)]
    rows += [(*rows[5][:2], rows[5][2] - 1), rows[5], ("short", DAY, 0.5), ("none", DAY, None)]
    got = {(r.coin_id, r.position): (r.peer_id, r.correlation, r.hours) for r in markets.asset_peers(spark.createDataFrame(rows, "coin_id string, hour timestamp, r double")).collect()}
    want = {}
    found, hours = markets.correlations(x, x)
    for i in range(12):
        best = sorted((-found[i, k], f"a{k:02d}", hours[i, k]) for k in range(12) if k != i and hours[i, k] >= 24)[:5]
        want |= {(f"a{i:02d}", n): (peer, -c, common) for n, (c, peer, common) in enumerate(best, 1)}
    assert len(want) > 40 and got == want


def test_run_monitor(spark, odd_dir):
    from snapmart.plans import ingest, lake, load

    hour = lambda t: t.replace(minute=0, second=0, microsecond=0)
    rejected = {r.file_path for r in load.quarantine_load(spark, odd_dir).collect()}
    want: dict = {}
    add = lambda h, i, n=1: want.setdefault(h, [0] * 5).__setitem__(i, want[h][i] + n)
    for r in ingest.page_retry_outcome(spark, odd_dir).where("vs_currency = 'usd'").collect():
        add(hour(r.run_at), 0)
        add(hour(r.run_at), 1, int(not r.succeeded))
    for r in lake.lake_scan(spark, odd_dir).collect():
        if r.ingestion_date and r.ingestion_hour.isdigit() and int(r.ingestion_hour) < 24:
            h = dt.datetime.combine(r.ingestion_date, dt.time(int(r.ingestion_hour)))
            add(h, 2)
            add(h, 3, int(r.file_path in rejected))
    assets: dict = {}
    for r in spark.read.parquet(f"{odd_dir}/market_history.parquet").select("snapshot_at", "coin_id").collect():
        assets.setdefault(r.snapshot_at, set()).add(r.coin_id)
    for t, ids in assets.items():
        add(hour(t), 4, int(len(ids) > 1))
    h = min(want)
    while h < max(want):
        h += dt.timedelta(hours=1)
        want.setdefault(h, [0] * 5)

    def state(pages, failed, files, refused, full):
        return ("not_loaded" if files else "missing") if not full else "incomplete" if failed or refused else "complete"

    got = {r.hour: list(r)[1:] for r in lake.hourly_run_monitor(spark, odd_dir).collect()}
    assert got == {h: [*n, state(*n)] for h, n in want.items()}
