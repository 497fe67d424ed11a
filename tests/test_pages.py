"""API page jobs against their reference SQL, and landed envelopes read back as a lake."""

from __future__ import annotations

import json

import pytest

from snapmart.operators import lake, pages
from snapmart.plans import ingest
from snapmart.sources.lake_files import read_lake_dir
from tests.helpers import duck_rows, rows_of

CASES = {
    "paged_source": pages.PAGED_SOURCE_SQL,
    "page_retry_outcome": pages.PAGE_RETRY_OUTCOME_SQL,
    "page_fetch_failures": pages.PAGE_FETCH_FAILURES_SQL,
}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, odd_dir, name, which):
    tables = small_dir if which == "small" else odd_dir
    df = getattr(ingest, name)(spark, tables)
    cols, want = duck_rows(tables, CASES[name])
    assert df.columns == cols
    assert rows_of(df) == want


def test_landed_files_round_trip(spark, small_dir, tmp_path):
    root = str(tmp_path / "lake")
    landed = {r.file_path: r for r in ingest.land_market_pages(spark, small_dir, lake_root=root).collect()}
    listing = read_lake_dir(spark, root)
    scanned = lake.lake_scan(listing, keep_content=True)
    parsed = lake.parsed_files(scanned)
    status = dict(lake.envelope_validation(parsed).collect())
    assert set(status) == set(landed)
    assert set(status.values()) == {"ok"}
    for row in listing.collect():
        doc = json.loads(row.content)
        want = landed[row.file_path]
        assert doc["metadata"] == {
            "source": "marketfeed",
            "dataset": "market_snapshot",
            "ingested_at_utc": want.ingested_at_utc,
            "record_count": want.record_count,
        }
        assert doc["data"] == json.loads(want.data)
    records = lake.flatten_records(lake.ok_files(parsed))
    source = ingest.response_records(spark, small_dir)
    assert records.count() == source.count()


def test_response_records_keep_every_field(spark, small_dir):
    ok = ingest.paged_source(spark, small_dir).where("ok").collect()
    want = {}
    for r in ok:
        for i, rec in enumerate(json.loads(r.body)):
            want[(r.run_at, r.page, i)] = rec
    got = {(r.run_at, r.page, r.record_pos): json.loads(r.record) for r in ingest.response_records(spark, small_dir).collect()}
    assert got == want


def test_lake_keys_do_not_depend_on_session_zone(spark, small_dir):
    before = rows_of(ingest.lake_keys(spark, small_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        from snapmart.operators.pages import landed_pages
        from snapmart.sources.tables import read_api_pages

        landed = landed_pages(read_api_pages(spark, small_dir))
        after = rows_of(landed.select("run_at", "page", "ingestion_hour", "stamp", "file_path"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[:2] + r[3:] for r in before] == after


def test_text_after_the_array_is_not_ok(spark):
    bodies = [(1, '[{"id":"a"}] junk'), (2, '[{"id":"a"}]'), (3, '[]'), (4, '{"id":"a"}'), (5, '[1],[2]')]  # made up for the test
    df = spark.createDataFrame(bodies, "n int, body string")
    assert {r.n for r in df.where(pages.body_array(df.body).isNotNull()).collect()} == {2, 3}


def test_all_failed_pages_are_reported(spark, tmp_path):
    import datetime as dt

    at = dt.datetime(2026, 3, 1)
    rows = [(i, at, at, "usd", i, 250, 1, 500, 10, "down") for i in range(1, 61)]  # made up for the test
    table = "fetch_id long, run_at timestamp, requested_at timestamp, vs_currency string, page int, per_page int, attempt int, status_code int, elapsed_ms int, body string"
    spark.createDataFrame(rows, table).write.parquet(str(tmp_path / "api_pages.parquet"))
    root = str(tmp_path / "lake")
    assert ingest.land_market_pages(spark, str(tmp_path), lake_root=root).count() == 0
    assert ingest.read_failed_pages(spark, root).count() == 60
