"""Loader runs against a plain-Python merge of the same records, and the streaming load against the batch one."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from snapmart.operators import warehouse as W
from snapmart.plans import lake as lake_plans
from snapmart.plans import load
from snapmart.sources.dated_table import DatedTable
from snapmart.sources.tables import read_market_history

CLOCK = dt.datetime(2027, 1, 1, 0, 0, tzinfo=dt.timezone.utc)
COLS = ["coin_id", "symbol", "name", "current_price", "market_cap", "total_volume",
        "price_change_percentage_24h", "market_cap_rank", "snapshot_at", "source_file"]


def _naive(rows: list[dict]) -> list[dict]:
    out = []
    for r in rows:
        r = dict(r)
        for c in ("snapshot_at", "loaded_at"):
            if isinstance(r.get(c), dt.datetime) and r[c].tzinfo is not None:
                r[c] = r[c].astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(r)
    return out


def python_upsert(stored: list[dict], batch: list[dict]) -> dict:
    """Key -> row: the batch's last occurrence (greatest file, then position) replaces the stored row."""
    stored = _naive(stored)
    table = {(r["coin_id"], r["snapshot_at"]): {c: r[c] for c in COLS} for r in stored}
    for r in sorted(batch, key=lambda r: (r["source_file"], r["record_pos"])):
        if r["coin_id"] is None or r["snapshot_at"] is None:
            continue
        table[(r["coin_id"], r["snapshot_at"])] = {c: r[c] for c in COLS}
    return table


def _as_table(rows) -> dict:
    return {(r["coin_id"], r["snapshot_at"]): {c: r[c] for c in COLS} for r in rows}


@pytest.fixture(scope="module")
def expected_raw(spark, odd_dir):
    stored = pq.read_table(f"{odd_dir}/market_history.parquet").to_pylist()
    accepted = {r.source_file for r in lake_plans.load_constraints(spark, odd_dir).collect() if r.accepted}
    batch = [r.asDict() for r in lake_plans.flatten_records(spark, odd_dir).collect() if r.source_file in accepted]
    return python_upsert(stored, batch), {r["source_file"] for r in batch}


def test_raw_upsert_matches_python_merge(spark, odd_dir, expected_raw):
    want, loaded_files = expected_raw
    raw = load.raw_upsert(spark, odd_dir, loaded_at=CLOCK).collect()
    got = _as_table(r.asDict() for r in raw)
    assert len(raw) == len(got)
    assert got == want
    stamped = {r.loaded_at for r in raw if r.source_file in loaded_files}
    assert stamped == {CLOCK.replace(tzinfo=None)}


def test_quarantine_lists_every_rejected_file(spark, odd_dir):
    got = dict(load.quarantine_load(spark, odd_dir, loaded_at=CLOCK).collect())
    status = dict(lake_plans.envelope_validation(spark, odd_dir).collect())
    checks = {r.source_file: r for r in lake_plans.load_constraints(spark, odd_dir).collect()}
    want = {}
    for path, s in status.items():
        if s != "ok":
            want[path] = s
        elif checks[path].null_keys > 0:
            want[path] = "null_key"
        elif checks[path].bad_values > 0:
            want[path] = "bad_value"
    assert got == want


def test_named_file_rejection_leaves_raw_unchanged(spark, odd_dir):
    wh = load.new_warehouse(spark, odd_dir)
    before = sorted(W.read_raw(spark, wh).inputFiles())
    bad = next(r.file_path for r in load.quarantine_load(spark, odd_dir, loaded_at=CLOCK).collect())
    with pytest.raises(W.LoadRejectedError):
        load.load_named_file(spark, odd_dir, bad, loaded_at=CLOCK, warehouse=wh)
    assert sorted(W.read_raw(spark, wh).inputFiles()) == before


def test_mart_refresh_equals_daily_metrics(spark, small_dir):
    from snapmart.plans import history
    from tests.helpers import rows_of

    assert rows_of(load.mart_refresh(spark, small_dir)) == rows_of(history.daily_metrics(spark, small_dir))


def test_incremental_mart_equals_full_rebuild_on_touched_days(spark, odd_dir):
    from tests.helpers import rows_of

    part = load.mart_incremental_refresh(spark, odd_dir, loaded_at=CLOCK)
    full = load.end_to_end_refresh(spark, odd_dir, loaded_at=CLOCK)
    days = [r.snapshot_date for r in part.select("snapshot_date").distinct().collect()]
    assert rows_of(part) == rows_of(full.where(full.snapshot_date.isin(days)))



def test_backfill_loads_only_late_files(spark, odd_dir):
    from snapmart.operators import lake as lake_ops
    from snapmart.operators import models
    from snapmart.sources.tables import read_lake_files, read_market_history
    from tests.helpers import rows_of

    history = read_market_history(spark, odd_dir)
    newest = max(r.snapshot_at for r in history.select("snapshot_at").collect())
    stored = {r.snapshot_at for r in history.select("snapshot_at").distinct().collect()}
    times = {r.file_path: r.snapshot_at for r in lake_plans.envelope_times(spark, odd_dir).collect() if r.parse_ok}
    accepted = {r.source_file for r in lake_plans.load_constraints(spark, odd_dir).collect() if r.accepted}
    late = {p for p, t in times.items() if p in accepted and t < newest and t not in stored}

    got = load.backfill_late_files(spark, odd_dir, loaded_at=CLOCK)
    scanned = lake_ops.lake_scan(read_lake_files(spark, odd_dir), keep_content=True)
    batch = lake_ops.flatten_records(lake_ops.ok_files(lake_ops.parsed_files(scanned)))
    batch = batch.where(batch.source_file.isin(sorted(late)))
    wh = load.new_warehouse(spark, odd_dir)
    W.upsert(spark, wh, batch, CLOCK)
    days = sorted({dt.datetime(t.year, t.month, t.day).date() for p, t in times.items() if p in late})
    want = models.daily_metrics(models.staging_market(W.read_raw(spark, wh))).where(
        "snapshot_date IN (" + ",".join(f"DATE'{d}'" for d in days) + ")"
    )
    assert rows_of(got) == rows_of(want)


def test_late_files_are_chosen_without_parsing_a_text_twice(spark, odd_dir):
    late = load.late_files(load._scan(spark, odd_dir), read_market_history(spark, odd_dir))
    assert late.count() and "parse_json" not in late._jdf.queryExecution().toString()


def test_reload_range_only_touches_its_files(spark, odd_dir):
    first = dt.date(2026, 3, 28)
    raw = load.reload_date_range(spark, odd_dir, first, first, loaded_at=CLOCK).collect()
    reloaded = {r.source_file for r in raw if r.loaded_at == CLOCK.replace(tzinfo=None)}
    assert reloaded
    assert all("ingestion_date=2026-03-28/" in f for f in reloaded)
    assert len({(r.coin_id, r.snapshot_at) for r in raw}) == len(raw)


def test_end_to_end_names_its_layers(spark, small_dir):
    from tests.helpers import rows_of

    mart = load.end_to_end_refresh(spark, small_dir, loaded_at=CLOCK, catalog=True)
    assert rows_of(spark.table("analytics.daily_metrics").select(*mart.columns)) == rows_of(mart)
    assert spark.table("staging.stg_market").count() == spark.table("raw.market_history").count()


def test_existing_table_of_a_layers_name_survives(spark, small_dir, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS taken LOCATION '{tmp_path}/taken.db'")
    spark.range(3).write.mode("overwrite").saveAsTable("taken.market_history")
    with pytest.raises(W.TableExistsError, match="taken.market_history already exists"):
        W.register_tables(spark, W.Warehouse(str(tmp_path)), raw_db="taken", staging_db="taken", mart_db="taken")
    assert spark.table("taken.market_history").count() == 3


def test_every_rejected_file_is_named(spark):
    rows = [(f"raw/{i:02d}.json", "invalid_json") for i in range(25)]  # made up for the test
    with pytest.raises(W.LoadRejectedError) as error:
        W.require_accepted(spark.createDataFrame(rows, "file_path string, reason string"), "load")
    assert all(path in str(error.value) for path, _ in rows)


def test_hourly_runs_build_on_each_other(spark, small_dir, tmp_path):
    from snapmart.plans import ingest

    runs = [r.run_at for r in ingest.paged_source(spark, small_dir).where("ok").select("run_at").distinct().orderBy("run_at").limit(2).collect()]
    wh = load.new_warehouse(spark, small_dir)
    before = W.read_raw(spark, wh).count()
    sizes, files = [], []
    for run in runs:
        sizes.append(ingest.hourly_ingest_load(spark, small_dir, run, CLOCK, 0, wh, str(tmp_path / "lake")).count())
        files.append(set(W.read_raw(spark, wh).inputFiles()))
    assert before < sizes[0] < sizes[1]
    assert files[0] & files[1]  # dates that the second run did not touch keep their files


class StoppingTable(DatedTable):
    """Stops the first loads of each run: while writing, or when all is written but not yet shown."""

    stops: list = []

    def _write(self, rows, dates):
        if self.stops and self.stops[0] == "writing":
            some = sorted(dates)[:2]
            super()._write(rows.where(rows.snapshot_date.isin(some)), some)
            raise RuntimeError(self.stops.pop(0))
        return super()._write(rows, dates)

    def _point(self, spark, places):
        if self.stops:
            raise RuntimeError(self.stops.pop(0))
        super()._point(spark, places)


@pytest.fixture
def stopping(monkeypatch):
    monkeypatch.setattr(W, "DatedTable", StoppingTable)
    StoppingTable.stops = []
    return StoppingTable.stops


def test_batch_load_that_stops_shows_nothing_and_completes_when_started_again(spark, odd_dir, expected_raw, stopping):
    want, _ = expected_raw
    wh = load.new_warehouse(spark, odd_dir)
    before = _as_table(r.asDict() for r in W.read_raw(spark, wh).collect())
    stopping += ["writing", "writing", "showing"]
    while stopping:
        with pytest.raises(RuntimeError, match=stopping[0]):
            load.raw_upsert(spark, odd_dir, loaded_at=CLOCK, warehouse=wh)
        assert _as_table(r.asDict() for r in W.read_raw(spark, wh).collect()) == before
    assert _as_table(r.asDict() for r in load.raw_upsert(spark, odd_dir, loaded_at=CLOCK, warehouse=wh).collect()) == want


def test_retried_step_of_an_hourly_run_keeps_all_rows(spark, small_dir, tmp_path, stopping):
    from snapmart.plans import ingest

    whole = ingest.hourly_ingest_load(spark, small_dir, None, CLOCK, 0, None, str(tmp_path / "a")).collect()
    wh = load.new_warehouse(spark, small_dir)
    stopping += ["writing", "showing"]
    again = ingest.hourly_ingest_load(spark, small_dir, None, CLOCK, 0, wh, str(tmp_path / "b")).collect()
    assert not stopping and _as_table(r.asDict() for r in again) == _as_table(r.asDict() for r in whole)


def test_drill_shows_the_old_table_until_the_load_is_complete(spark, odd_dir):
    from snapmart.plans import recovery

    seen = {(r.reading, r.snapshot_date): (r.raw_rows, r.loaded_rows) for r in recovery.interrupted_load(spark, odd_dir, CLOCK).collect()}
    count = lambda rows: Counter(r.snapshot_at.date() for r in rows)
    stored, loaded = W.read_raw(spark, load.new_warehouse(spark, odd_dir)).collect(), load.raw_upsert(spark, odd_dir, CLOCK).collect()
    new = count(r for r in loaded if r.loaded_at == CLOCK.replace(tzinfo=None))
    want = {("stopped", d): (n, 0) for d, n in count(stored).items()} | {("finished", d): (n, new[d]) for d, n in count(loaded).items()}
    assert seen == want


def test_storage_holds_at_most_one_former_copy_of_a_date(spark, small_dir):
    wh = load.new_warehouse(spark, small_dir)
    size = lambda: sum(f.stat().st_size for f in Path(wh.raw.path.removeprefix("file:")).rglob("*.parquet"))
    for _ in range(3):
        load.raw_upsert(spark, small_dir, CLOCK, wh)
    after = size()
    load.raw_upsert(spark, small_dir, CLOCK, wh)
    assert size() < 1.1 * after


def test_dashboard_reads_only_the_days_it_shows(spark, small_dir):
    from snapmart.plans import dashboard, history
    from tests.helpers import norm, rows_of

    wh = load.new_warehouse(spark, small_dir)
    W.refresh_mart(spark, wh)
    assert rows_of(dashboard.top_market_cap(spark, wh)) == rows_of(history.top_market_cap(spark, small_dir))
    latest = max(wh.mart.places(spark))
    assert all(f"snapshot_date={latest}/" in f for f in dashboard.latest_day_rows(spark, wh).inputFiles())
    page = dashboard.price_history(spark, wh, 20)
    ordered = lambda df: [tuple(map(norm, r)) for r in df.collect()]
    assert [r[0] for r in ordered(page)] == [r[0] for r in ordered(history.price_history(spark, small_dir).limit(20))]
    assert sorted(ordered(page), key=str) == sorted(ordered(history.price_history(spark, small_dir).limit(20)), key=str)
    assert len({f.rpartition("/")[0] for f in page.inputFiles()}) < len(wh.mart.places(spark))


def test_layers_are_set_up_once(spark, odd_dir, small_dir):
    from snapmart.plans import history
    from tests.helpers import rows_of

    first = rows_of(load.warehouse_layers(spark, odd_dir))
    kinds = {"raw": "table", "staging": "view", "analytics": "table"}
    want = []
    for layer, query in {"raw": None, "staging": history.staging_market, "analytics": history.daily_metrics}.items():
        table = query(spark, odd_dir) if query else read_market_history(spark, odd_dir)
        want += [(layer, name, kind, kinds[layer], table.count()) for name, kind in table.dtypes]
    assert first == sorted(want)
    assert rows_of(load.warehouse_layers(spark, odd_dir)) == first
    assert rows_of(load.warehouse_layers(spark, small_dir)) != first


def test_cycles_together_equal_cycles_in_order(spark, data_root, tmp_path):
    from snapmart.plans import ingest
    from snapmart.sources.tables import read_api_pages

    tables = str(data_root / "sf0.01")
    runs = sorted(r.run_at for r in read_api_pages(spark, tables).where("vs_currency = 'usd'").select("run_at").distinct().collect())
    wh, refused = load.new_warehouse(spark, tables), set()
    for run in runs:
        try:
            ingest.hourly_ingest_load(spark, tables, run, CLOCK, 0, wh, str(tmp_path / "lake"))
        except W.LoadRejectedError:
            refused.add(run)
    want = _as_table(r.asDict() for r in W.read_raw(spark, wh).collect())

    both = load.new_warehouse(spark, tables)
    ingest.hourly_cycles(spark, tables, until=runs[len(runs) // 2], loaded_at=CLOCK, warehouse=both)
    got = ingest.hourly_cycles(spark, tables, loaded_at=CLOCK, warehouse=both)
    assert _as_table(r.asDict() for r in got.collect()) == want
    report = {r.run_at: r.loaded for r in ingest.read_cycles(spark, both).collect()}
    assert report == {run: run not in refused for run in runs}
