"""Lake jobs against plain-Python readings of the same files, and on small made-up files."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from snapmart.operators import lake
from snapmart.plans import lake as plans
from snapmart.schemas import LAKE_FILES_SCHEMA

PATTERN = re.compile(r"^raw/marketfeed/market_snapshot/ingestion_date=([^/]+)/ingestion_hour=([^/]+)/([^/]*\.json)$")


def python_status(text: str) -> str:
    """The loader's rules, read with Python's json module (which keeps the last duplicate key)."""
    try:
        doc = json.loads(text)
    except ValueError:
        return "invalid_json"
    if not isinstance(doc, dict) or "data" not in doc:
        return "invalid_format"
    meta = doc.get("metadata")
    if not isinstance(doc["data"], list) or not isinstance(meta, dict):
        return "missing_fields"
    ts = meta.get("ingested_at_utc")
    if ts is None or ts == "":
        return "missing_fields"
    if any(not isinstance(r, dict) for r in doc["data"]):
        return "invalid_record"
    return "ok"


def lake_rows(tables_dir: str):
    t = pq.read_table(f"{tables_dir}/lake_files.parquet").to_pylist()
    return [r for r in t if PATTERN.match(r["file_path"])]


def test_scan_keeps_only_snapshot_files(spark, odd_dir):
    got = {r.file_path for r in plans.lake_scan(spark, odd_dir).collect()}
    assert got == {r["file_path"] for r in lake_rows(odd_dir)}


def test_validation_matches_python_loader(spark, odd_dir):
    got = dict(plans.envelope_validation(spark, odd_dir).collect())
    want = {r["file_path"]: python_status(r["content"]) for r in lake_rows(odd_dir)}
    assert got == want


def test_load_summary_counts_every_record(spark, odd_dir):
    got = {r.source_file: r.record_count for r in plans.load_summary(spark, odd_dir).collect()}
    want = {
        r["file_path"]: len(json.loads(r["content"])["data"])
        for r in lake_rows(odd_dir)
        if python_status(r["content"]) == "ok"
    }
    assert got == want


def _listing(spark, files: dict[str, str]):
    when = dt.datetime(2026, 3, 30, 12, 0)
    rows = [
        (path, dt.date(2026, 3, 30), "12", when, len(text.encode()), text) for path, text in files.items()
    ]
    return spark.createDataFrame(rows, LAKE_FILES_SCHEMA)


def _envelope(records, ts="2026-03-30T12:00:05+00:00"):
    return json.dumps({"metadata": {"source": "s", "dataset": "d", "ingested_at_utc": ts, "record_count": 9}, "data": records})


BASE = "raw/marketfeed/market_snapshot/ingestion_date=2026-03-30/ingestion_hour=12/"


def test_flatten_types_and_bad_values(spark):
    # Made-up records for the test, holding good and bad values.
    records = [
        {"id": "a", "symbol": "A ", "name": "Ä", "current_price": 1.2e-05, "market_cap": 10, "market_cap_rank": 2.5},
        {"id": "b", "current_price": "1.5", "total_volume": "1,5", "price_change_percentage_24h": "abc"},
        {"id": None, "market_cap": True},
        {"ID": "c"},
    ]
    listing = _listing(spark, {BASE + "f1.json": _envelope(records)})
    ok = lake.ok_files(lake.parsed_files(lake.lake_scan(listing, keep_content=True)))
    flat = {r.record_pos: r for r in lake.flatten_records(ok).collect()}
    assert flat[0].symbol == "A " and flat[0].name == "Ä"
    assert flat[0].current_price == Decimal("0.000012")
    assert flat[0].market_cap_rank == 3
    assert flat[1].current_price == Decimal("1.5") and flat[1].total_volume is None
    assert flat[2].coin_id is None and flat[3].coin_id is None
    bad = {(r.record_pos, r.field, r.value) for r in lake.typed_records(ok).collect()}
    assert bad == {(1, "total_volume", '"1,5"'), (1, "price_change_percentage_24h", '"abc"'), (2, "market_cap", "true")}
    verdict = lake.load_constraints(ok).first()
    assert (verdict.records, verdict.null_keys, verdict.bad_values, verdict.accepted) == (4, 2, 3, False)


def test_envelope_time_offsets(spark):
    # Made-up envelopes with several offset spellings.
    files = {
        BASE + "a.json": _envelope([], "2026-03-30T21:30:00-03:00"),
        BASE + "b.json": _envelope([], "2026-03-30T12:00:05.250Z"),
        BASE + "c.json": _envelope([], "30/03/2026 12:00"),
    }
    ok = lake.ok_files(lake.parsed_files(lake.lake_scan(_listing(spark, files), keep_content=True)))
    got = {r.file_path.rsplit("/", 1)[1]: r for r in lake.envelope_times(ok).collect()}
    assert got["a.json"].snapshot_date == dt.date(2026, 3, 31) and got["a.json"].snapshot_hour == 0
    assert got["b.json"].snapshot_at == dt.datetime(2026, 3, 30, 12, 0, 5, 250000)
    assert got["c.json"].parse_ok is False and got["c.json"].snapshot_at is None


def test_validation_edge_cases(spark):
    # Made-up broken files for the test.
    files = {
        BASE + "bom.json": "﻿" + _envelope([]),
        BASE + "two.json": _envelope([]) + _envelope([]),
        BASE + "dup.json": '{"data": 1, "data": [], "metadata": {"ingested_at_utc": "2026-03-30T12:00:00Z"}}',
        BASE + "nan.json": '{"data": [{"id": "x", "current_price": NaN}], "metadata": {"ingested_at_utc": "2026-03-30T12:00:00Z"}}',
        BASE + "arr.json": "[" + _envelope([]) + "]",
        BASE + "nometa.json": '{"data": [], "metadata": null}',
        BASE + "scalar.json": _envelope([1]),
        BASE + "empty.json": "",
    }
    got = dict(
        lake.envelope_validation(lake.parsed_files(lake.lake_scan(_listing(spark, files), keep_content=True))).collect()
    )
    want = {BASE + k: python_status(v) for k, v in [(p.rsplit("/", 1)[1], t) for p, t in files.items()]}
    assert got == want


def test_latest_snapshot_picks_newest_run(spark):
    # Made-up file names: two pages of the newest run and an older run in the same hour.
    files = {
        BASE + "market_snapshot_20260330T120005Z_p00001.json": _envelope([]),
        BASE + "market_snapshot_20260330T120005Z_p00002.json": _envelope([]),
        BASE + "market_snapshot_20260330T120001Z_p00001.json": _envelope([]),
    }
    got = {r.file_path for r in lake.latest_snapshot(lake.lake_scan(_listing(spark, files), keep_content=True)).collect()}
    assert got == {BASE + "market_snapshot_20260330T120005Z_p00001.json", BASE + "market_snapshot_20260330T120005Z_p00002.json"}


def test_empty_lake_fails(spark):
    listing = _listing(spark, {"raw/marketfeed/market_snapshot/stray.json": "{}"})
    with pytest.raises(lake.EmptyLakeError):
        lake.require_files(lake.lake_scan(listing))


def test_number_as_id_is_a_bad_value_and_not_a_null_key(spark):
    path = BASE + "x.json"  # made up for the test
    ok = lake.ok_files(lake.parsed_files(lake.lake_scan(_listing(spark, {path: _envelope([{"id": 123}, {"id": None}, {}])}), keep_content=True)))
    row = lake.load_constraints(ok).first()
    assert (row.records, row.null_keys, row.bad_values, row.accepted) == (3, 2, 1, False)


def test_words_inside_strings_stay_in_files_with_a_bare_nan(spark):
    path = BASE + "x.json"  # made up for the test
    text = _envelope([{"id": "a", "name": "x, NaN, y", "other": "HERE"}]).replace('"HERE"', "NaN")
    ok = lake.ok_files(lake.parsed_files(lake.lake_scan(_listing(spark, {path: text}), keep_content=True)))
    assert [r.name for r in lake.flatten_records(ok).collect()] == ["x, NaN, y"]
