"""The paged endpoint as a data source: batch reads, and streams that go on after a stop."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest

from snapmart.operators import pages
from snapmart.operators import warehouse as W
from snapmart.schemas import RAW_DDL
from snapmart.sources.page_source import RUN_FORMAT, RecordedEndpoint, register

START = dt.datetime(2026, 3, 1, 22, tzinfo=dt.timezone.utc)


def record(root: Path, hour: int, page: int, *answers: tuple) -> None:
    """Write a page's answers, made up for the test, as a recording."""
    at = START + dt.timedelta(hours=hour)
    request = {"run_at": at.isoformat(), "requested_at": (at + dt.timedelta(seconds=7)).isoformat(), "vs_currency": "usd", "page": page, "per_page": 2}
    file = root / at.strftime(RUN_FORMAT) / f"{page}.json"
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(json.dumps(request | {"recorded": [{"status_code": s, "body": b} for s, b in answers]}), encoding="utf-8")


def listing(price: float, *ids: str) -> str:
    return json.dumps([{"id": i, "current_price": price} for i in ids])


@pytest.fixture
def recording(tmp_path) -> Path:
    root = tmp_path / "recorded"
    record(root, 0, 1, (200, listing(1, "a", "b")))
    record(root, 0, 2, (None, None), (500, "<html>"), (200, listing(1, "ç")), (200, "[]"))
    record(root, 1, 1, (429, "{}"), (200, "[1"), (None, None), (200, "[]"))
    return root


@pytest.fixture
def warehouse(spark, tmp_path):
    wh = W.Warehouse(str(tmp_path / "warehouse"))
    W.create_raw(spark.createDataFrame([], RAW_DDL), wh)
    return wh


def test_a_batch_read_gives_the_last_answer_of_every_page(spark, recording):
    register(spark, RecordedEndpoint(spark, str(recording)), retry_delay=0)
    read = spark.read.format("market_pages").load()
    assert read.rdd.getNumPartitions() == 3
    got = {(r.run_at.hour, r.page): (r.attempt, r.status_code, r.ok) for r in pages.paged_source(read).collect()}
    assert got == {(22, 1): (1, 200, True), (22, 2): (3, 200, True), (23, 1): (3, None, False)}
    register(spark, RecordedEndpoint(spark, str(recording / "none")), retry_delay=0)
    assert spark.read.format("market_pages").load().count() == 0
