"""History jobs equal their reference SQL, run by DuckDB over the same tables."""

import pytest

from snapmart.plans import history
from tests.helpers import duck_rows, rows_of

CASES = {
    "staging_market": history.STAGING_MARKET_SQL,
    "daily_metrics": history.DAILY_METRICS_SQL,
    "daily_reading_counts": history.DAILY_READING_COUNTS_SQL,
    "latest_day": history.LATEST_DAY_SQL,
    "latest_day_rows": history.LATEST_DAY_ROWS_SQL,
    "top_market_cap": history.TOP_MARKET_CAP_SQL,
    "daily_top_market_cap": history.DAILY_TOP_MARKET_CAP_SQL,
    "price_history": history.PRICE_HISTORY_SQL,
    "check_not_null": history.CHECK_NOT_NULL_SQL,
    "check_unique_grain": history.CHECK_UNIQUE_GRAIN_SQL,
    "quality_tests": history.QUALITY_TESTS_SQL,
    "layer_counts": history.LAYER_COUNTS_SQL,
    "latest_asset_rows": history.LATEST_ASSET_ROWS_SQL,
    "asset_renames": history.ASSET_RENAMES_SQL,
    "snapshot_gaps": history.SNAPSHOT_GAPS_SQL,
    "snapshot_asset_counts": history.SNAPSHOT_ASSET_COUNTS_SQL,
    "coin_listing_spans": history.COIN_LISTING_SPANS_SQL,
    "rank_drift": history.RANK_DRIFT_SQL,
    "daily_kpis": history.DAILY_KPIS_SQL,
    "hourly_price_series": history.HOURLY_PRICE_SERIES_SQL,
    "market_overview": history.MARKET_OVERVIEW_SQL,
    "asset_versions": history.ASSET_VERSIONS_SQL,
    "asset_risk": history.ASSET_RISK_SQL,
    "asset_peers": history.ASSET_PEERS_SQL,
    "freshness_check": history.FRESHNESS_CHECK_SQL,
    "market_page": history.MARKET_PAGE_SQL,
}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, odd_dir, name, which):
    tables = small_dir if which == "small" else odd_dir
    df = getattr(history, name)(spark, tables)
    cols, want = duck_rows(tables, CASES[name])
    assert df.columns == cols
    assert rows_of(df) == want


def test_distinct_assets_estimate_is_close(spark, small_dir):
    got = dict(history.daily_distinct_assets_approx(spark, small_dir).collect())
    _, exact = duck_rows(small_dir, history.DAILY_DISTINCT_ASSETS_SQL)
    assert len(got) == len(exact)
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


def test_top_list_puts_unknown_market_cap_first(spark):
    from snapmart.operators import reports

    # Made-up mart rows for the test: an unknown peak market cap sorts first, as a bare DESC does.
    mart = spark.createDataFrame(
        [("a", "x", "A", 5.0), ("b", "y", "B", None), ("c", "z", "C", 7.0)],
        "coin_id string, symbol string, name string, max_market_cap double",
    )
    ordered = [r.coin_id for r in mart.orderBy(*reports.top_order()).collect()]
    assert ordered == ["b", "c", "a"]


def test_rank_drift_flags_order_changes(spark):
    import datetime as dt
    from decimal import Decimal

    from snapmart.operators import history_reports as hr
    from snapmart.schemas import RAW_SCHEMA

    t = dt.datetime(2026, 3, 30, 12)
    # Made-up snapshot: b and c swapped their stored ranks; the solo poll at t2 is ignored.
    rows = [
        ("a", 300, 1, t), ("b", 100, 2, t), ("c", 200, 3, t), ("d", None, None, t),
        ("b", 100, 9, t + dt.timedelta(minutes=5)),
    ]
    raw = spark.createDataFrame(
        [(c, None, None, None, None if cap is None else Decimal(cap), None, None, rank, at, None, at)
         for c, cap, rank, at in rows],
        RAW_SCHEMA,
    )
    got = {(r.coin_id, r.rank_place, r.cap_place) for r in hr.rank_drift(raw).collect()}
    assert got == {("b", 2, 3), ("c", 3, 2)}


def test_a_far_off_snapshot_leaves_every_hour_between_as_a_gap(spark):
    import datetime as dt

    from snapmart.operators import history_reports as hr

    start = dt.datetime(2026, 1, 1, 5)
    hours = [0, 1, 3, 3003]  # made up for the test
    raw = spark.createDataFrame([(c, start + dt.timedelta(hours=h, minutes=9)) for h in hours for c in "ab"], "coin_id string, snapshot_at timestamp")
    got = {r.gap_hour: r.hours_since_previous for r in hr.snapshot_gaps(raw).collect()}
    assert got == {start + dt.timedelta(hours=2): 1} | {start + dt.timedelta(hours=3 + n): n for n in range(1, 3000)}


def test_dashboard_rows_come_in_order(spark, small_dir):
    def unknown_first(value):
        return (value is not None, 0 if value is None else -value)

    top = [unknown_first(r.max_market_cap) for r in history.top_market_cap(spark, small_dir).collect()]
    prices = [(-r.snapshot_date.toordinal(), unknown_first(r.avg_price)) for r in history.price_history(spark, small_dir).collect()]
    assert len(top) == 10 and top == sorted(top)
    assert len(prices) > 10 and prices == sorted(prices)
