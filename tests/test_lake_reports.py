"""Lake reports and the load preview over a small made-up lake, with the expected values written out."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from snapmart.plans import lake as plans
from snapmart.plans import load
from snapmart.schemas import LAKE_FILES_SCHEMA, RAW_SCHEMA

DAY = dt.date(2026, 3, 1)
TEN = dt.datetime(2026, 3, 1, 10)
FOLDER = "raw/marketfeed/market_snapshot/ingestion_date=2026-03-01/ingestion_hour="
A, B, C, BROKEN = FOLDER + "10/a.json", FOLDER + "10/b.json", FOLDER + "09/c.json", FOLDER + "10/broken.json"


def envelope(at: str, records: list) -> str:
    return json.dumps({"metadata": {"ingested_at_utc": at}, "data": records})


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Made up for the tests: keys repeated within and across files, a misfoldered, a late and a broken file."""
    root = str(tmp_path_factory.mktemp("tables"))
    contents = {
        A: (envelope("2026-03-01T10:00:00Z", [{"id": "x", "current_price": 1}, {"id": "y", "current_price": 2}, {"id": "x", "current_price": 3, "tags": [None]}]), TEN + dt.timedelta(minutes=5)),
        B: (envelope("2026-03-01T10:00:00Z", [{"id": "y", "current_price": 5, "name": None}]), TEN + dt.timedelta(hours=2)),
        C: (envelope("2026-03-01T11:00:00Z", []), TEN + dt.timedelta(minutes=61)),
        BROKEN: ("not json", TEN),
    }
    files = [(path, DAY, path[len(FOLDER) :][:2], landed, len(text), text) for path, (text, landed) in contents.items()]
    spark.createDataFrame(files, LAKE_FILES_SCHEMA).write.parquet(f"{root}/lake_files.parquet")
    stored = [("x", None, None, Decimal(3), None, None, None, None, TEN, "/mnt/lake/" + A, TEN), ("y", None, None, Decimal(4), None, None, None, 7, TEN, "/mnt/lake/" + A, TEN)]
    spark.createDataFrame(stored, RAW_SCHEMA).write.parquet(f"{root}/market_history.parquet")
    return root


def rows(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_repeated_keys_name_the_row_that_wins(spark, tables):
    assert rows(plans.batch_duplicate_keys(spark, tables)) == {("x", TEN, 2, 1, A, 2), ("y", TEN, 2, 2, B, 0)}


def test_misfoldered_and_late_files(spark, tables):
    assert rows(plans.lake_partition_mismatch(spark, tables)) == {(C, DAY, "09", TEN + dt.timedelta(hours=1))}
    assert rows(plans.late_landings(spark, tables)) == {(B, TEN, TEN + dt.timedelta(hours=2), 120)}


def test_inventory_counts_broken_files_too(spark, tables):
    got = {r.ingestion_hour: (r.files, r.ok_files, r.records, r.first_modified, r.last_modified) for r in plans.lake_inventory(spark, tables).collect()}
    late = TEN + dt.timedelta(minutes=61)
    assert got == {"10": (3, 2, 4, TEN, TEN + dt.timedelta(hours=2)), "09": (1, 1, 0, late, late)}


def test_field_profile(spark, tables):
    want = {("id", "string", 4, 2), ("current_price", "number", 4, 2), ("tags", "array", 1, 1), ("name", "null", 1, 1)}
    assert rows(plans.record_field_profile(spark, tables)) == want


def test_unloaded_files_and_reconciliation(spark, tables):
    assert {(r.file_path, r.records) for r in plans.unloaded_lake_files(spark, tables).collect()} == {(B, 1), (C, 0)}
    assert rows(plans.load_reconciliation(spark, tables)) == {(A, 3, 2, 2, 0), (B, 1, 1, 0, 1), (C, 0, 0, 0, 0)}


def test_preview_tells_what_a_load_changes(spark, tables):
    got = [(r.coin_id, r.action, r.changed_columns, r.source_file) for r in load.load_preview(spark, tables).collect()]
    assert got == [("y", "update", ["current_price", "market_cap_rank"], B)]


def test_nothing_is_left_to_change_after_the_load(spark, odd_dir):
    wh = load.new_warehouse(spark, odd_dir)
    assert load.load_preview(spark, odd_dir, wh).count() > 0
    load.raw_upsert(spark, odd_dir, warehouse=wh)
    assert load.load_preview(spark, odd_dir, wh).count() == 0


def test_archive_keeps_records_whole(spark, tables, tmp_path):
    archive = plans.lake_archive(spark, tables, str(tmp_path / "archive"))
    got = {(r.source_file, r.record_pos): (r.snapshot_at, r.snapshot_date, r.fields, json.loads(r.record)) for r in archive.collect()}
    assert got == {
        (A, 0): (TEN, DAY, 2, {"id": "x", "current_price": 1}),
        (A, 1): (TEN, DAY, 2, {"id": "y", "current_price": 2}),
        (A, 2): (TEN, DAY, 3, {"id": "x", "current_price": 3, "tags": [None]}),
        (B, 0): (TEN, DAY, 3, {"id": "y", "current_price": 5, "name": None}),
    }
    others = spark.read.parquet(str(tmp_path / "archive" / "other_files")).collect()
    assert [(r.file_path, r.status, r.content) for r in others] == [(BROKEN, "invalid_json", "not json")]
