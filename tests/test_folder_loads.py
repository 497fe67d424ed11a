"""Lake folders: files that appear together, reads of chosen hours, the newest snapshot, and the page source."""

from __future__ import annotations

import datetime as dt
import io
import json
import tracemalloc
import urllib.error
import urllib.request
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapmart.operators import lake
from snapmart.operators import warehouse as W
from snapmart.plans import ingest, load
from snapmart.schemas import API_PAGES_DDL, RAW_DDL
from snapmart.sources import lake_files, market_api

CLOCK = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
HOUR = "raw/marketfeed/market_snapshot/ingestion_date=2026-03-{:02d}/ingestion_hour={:02d}"


def envelope(at: str, *ids: str) -> str:
    return json.dumps({"metadata": {"ingested_at_utc": at}, "data": [{"id": i, "current_price": 1.5} for i in ids]})


@pytest.fixture
def lake_root(tmp_path):
    """A small lake, made up for the test: path and text of its files."""
    files = {
        f"{HOUR.format(1, 5)}/a.json": envelope("2026-03-01T05:00:00Z", "a", "b"),
        f"{HOUR.format(2, 7)}/_b 100%+ü.json": envelope("2026-03-02T07:00:00Z", "a"),
        f"{HOUR.format(2, 7)}/.c.json": envelope("2026-03-02T07:00:00Z", "b", "b", "c"),
        f"{HOUR.format(2, 7)}/d.json.tmp": "half",
        f"{HOUR.format(1, 6)}/empty.json": "",
    }
    for path, text in files.items():
        (tmp_path / "lake" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "lake" / path).write_text(text, encoding="utf-8")
    return str(tmp_path / "lake"), files


@pytest.fixture
def warehouse(spark, tmp_path):
    wh = W.Warehouse(str(tmp_path / "warehouse"))
    W.create_raw(spark.createDataFrame([], RAW_DDL), wh)
    return wh


def test_whole_files_of_any_name_are_read(spark, lake_root):
    root, files = lake_root
    assert {r.file_path: r.content for r in lake_files.read_lake_dir(spark, root).collect()} == files
    chosen = lake_files.read_lake_dir(spark, root, [HOUR.format(1, 5)]).collect()
    assert [(str(r.ingestion_date), r.ingestion_hour, r.size_bytes) for r in chosen] == [("2026-03-01", "05", len(files[f"{HOUR.format(1, 5)}/a.json"]))]


def test_newest_folder_loads_whole_or_not_at_all(spark, lake_root, warehouse, monkeypatch):
    root, _ = lake_root
    listed, list_files = [], load.list_files
    monkeypatch.setattr(load, "list_files", lambda spark, root, folders: listed.extend(folders) or list_files(spark, root, folders))
    report = lambda: {r.file_path.rpartition("/")[2]: tuple(r)[1:] for r in load.load_newest_folder(spark, root, warehouse, CLOCK).collect()}
    assert report() == {"_b 100%+ü.json": ("loaded", 1, 1), ".c.json": ("loaded", 3, 2)}
    assert listed == [HOUR.format(2, 7)]  # older folders are not even listed
    (Path(root) / HOUR.format(2, 7) / "x.json").write_text("{", encoding="utf-8")
    (Path(root) / HOUR.format(2, 7) / "y.json").write_text('{"data": []}', encoding="utf-8")
    assert report() == {"x.json": ("invalid_json", None, 0), "y.json": ("missing_fields", None, 0)}  # no time: the newest
    (Path(root) / HOUR.format(3, 1)).mkdir(parents=True)
    for name, text in {"m_20260303T010000Z.json": envelope("2026-03-03T01:00:00Z", "a"), "n_20260303T010000Z.json": "["}.items():
        (Path(root) / HOUR.format(3, 1) / name).write_text(text, encoding="utf-8")
    assert report() == {"m_20260303T010000Z.json": ("held_back", None, 0), "n_20260303T010000Z.json": ("invalid_json", None, 0)}
    assert W.read_raw(spark, warehouse).count() == 3
    with pytest.raises(lake.EmptyLakeError):
        load.load_newest_folder(spark, f"{root}/elsewhere", warehouse)


def test_files_of_a_failed_write_never_appear(spark, tmp_path):
    rows = spark.range(40, numPartitions=8).select(F.format_string(f"{HOUR.format(1, 1)}/%02d.json", "id").alias("file_path"), F.col("id").cast("string").alias("content"))
    late = F.when(F.substring("file_path", -7, 2) == "39", F.raise_error(F.lit("stopped"))).otherwise(F.col("content"))
    root = tmp_path / "lake"
    with pytest.raises(Exception, match="stopped"):
        lake_files.write_lake_files(rows.withColumn("content", late), str(root))
    assert not [p for p in root.rglob("*") if p.is_file()]
    for _ in range(2):  # writing the same files again leaves the same files
        lake_files.write_lake_files(rows, str(root))
        assert {p.relative_to(root).as_posix(): p.read_text() for p in root.rglob("*") if p.is_file()} == {r.file_path: r.content for r in rows.collect()}


def test_hourly_load_opens_its_own_hour_only(spark, small_dir, tmp_path, monkeypatch):
    opened, read = [], ingest.read_lake_dir
    monkeypatch.setattr(ingest, "read_lake_dir", lambda spark, root, folders: opened.append(folders) or read(spark, root, folders))
    ingest.land_market_pages(spark, small_dir, lake_root=str(tmp_path / "lake"))
    ingest.hourly_ingest_load(spark, small_dir, None, CLOCK, 0, None, str(tmp_path / "lake"))
    assert [len(folders) for folders in opened] == [1]


def test_pages_are_requested_until_they_succeed(spark, tmp_path):
    at, good = dt.datetime(2026, 3, 1, 4), '[{"id": "a"}, {"id": "b"}]'
    answers = {  # page: (attempt, status, body), made up for the test
        1: [(1, 200, good)], 2: [(1, 500, "<html>"), (2, 200, good), (3, 200, "[]")], 3: [(1, None, None), (2, 200, '{"error": 1}'), (3, 200, good[:9]), (4, 200, good)],
        4: [(1, 500, "x"), (1, 200, "[]")], 5: [(1, 429, "{}")],
    }
    rows = [(10 * page + i, at, at + dt.timedelta(minutes=2 * i), "usd", page, 250, attempt, status, 5, body) for page, all_ in answers.items() for i, (attempt, status, body) in enumerate(all_)]
    spark.createDataFrame(rows, API_PAGES_DDL).write.parquet(str(tmp_path / "api_pages.parquet"))
    for _ in range(2):
        got = ingest.fetch_and_land_pages(spark, str(tmp_path), lake_root=str(tmp_path / "lake")).collect()
        assert {r.page: (r.requests, r.status_code, r.record_count) for r in got} == {1: (1, 200, 2), 2: (2, 200, 2), 3: (3, 200, None), 4: (2, 200, 0), 5: (1, 429, None)}
        held = {p.relative_to(tmp_path / "lake").as_posix() for p in (tmp_path / "lake/raw").rglob("*") if p.is_file()}
        assert held == {r.file_path for r in got if r.file_path}
    final = {r.page: (r.status_code, r.ok) for r in ingest.paged_source(spark, str(tmp_path)).collect()}
    assert final[4] == (200, True)  # of equal attempts the later one counts


def test_live_requests(monkeypatch):
    asked = []

    def urlopen(url, timeout):
        asked.append((url, timeout))
        if "&page=2&" in url:
            raise urllib.error.HTTPError(url, 429, "slow down", {}, io.BytesIO(b"{}"))
        if "&page=3&" in url:
            raise TimeoutError
        answer = io.BytesIO(b"[]")
        answer.status = 200
        return answer

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    get = market_api.http_transport("https://prices.example/api/")
    found = [get({"vs_currency": "usd", "per_page": 250, "page": n}, 1) for n in (1, 2, 3)]
    assert found == [(200, "[]"), (429, "{}"), (None, None)]
    assert asked[0] == ("https://prices.example/api/coins/markets?vs_currency=usd&order=market_cap_desc&per_page=250&page=1&sparkline=false", 30)


def test_texts_are_written_without_copies_in_memory(tmp_path):
    texts = [f"{i} é€😀 " * 50_000 for i in range(40)]
    batch = pa.RecordBatch.from_pydict({"file_path": [f"{HOUR.format(1, 1)}/{i}.json" for i in range(40)], "content": texts})
    writer = lake_files.LakeWriter(f"file:{tmp_path}/lake")
    tracemalloc.start()
    written = writer.write(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    writer.commit([written])
    assert [(tmp_path / "lake" / HOUR.format(1, 1) / f"{i}.json").read_text(encoding="utf-8") for i in range(40)] == texts
    assert peak < batch.nbytes / 40
