"""The landed JSON lake: file listing, envelope validation, times and typed records.

The lake holds one envelope document per file,
``{"metadata": {source, dataset, ingested_at_utc, record_count}, "data": [records]}``,
under ``raw/<source>/<dataset>/ingestion_date=YYYY-MM-DD/ingestion_hour=HH/``.
Every job here starts from a whole-file listing (path, mtime, size, text), parses
each file once into a VARIANT and derives everything else from it with built-in
expressions, so a file is the unit of parallelism and no Python runs per row.

A file is parsed by wrapping its text as ``[<text>,"<end marker>"]``: the wrapper
only parses to a two-element array ending in the marker when the text is exactly
one JSON value, which rejects a second document or junk after the first one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions import values as V
from snapmart.functions.time import file_stamp_time, parse_iso_instant, utc_date, utc_hour
from snapmart.schemas import LAKE_DATASET, LAKE_SOURCE


STATUS_OK = "ok"
STATUS_INVALID_JSON = "invalid_json"
STATUS_INVALID_FORMAT = "invalid_format"
STATUS_MISSING_FIELDS = "missing_fields"
STATUS_INVALID_RECORD = "invalid_record"

SCAN_COLUMNS = ["file_path", "ingestion_date", "ingestion_hour", "file_name", "modified_at", "size_bytes"]

# Record fields a loader takes, with the column each one fills.
TEXT_COLUMNS = {"id": "coin_id", "symbol": "symbol", "name": "name"}
DECIMAL_COLUMNS = ["current_price", "market_cap", "total_volume", "price_change_percentage_24h"]
RANK_COLUMN = "market_cap_rank"
LOADED_FIELDS = list(TEXT_COLUMNS) + DECIMAL_COLUMNS + [RANK_COLUMN]


class EmptyLakeError(RuntimeError):
    """No snapshot file was found under the lake's partition folders."""


def snapshot_path_pattern(source: str = LAKE_SOURCE, dataset: str = LAKE_DATASET) -> str:
    """Regex of a snapshot file path relative to the lake root, capturing date, hour and name."""
    return (
        rf"^raw/{source}/{dataset}/ingestion_date=([^/]+)/ingestion_hour=([^/]+)/([^/]*\.json)$"
    )


def lake_scan(
    lake_files: DataFrame, source: str = LAKE_SOURCE, dataset: str = LAKE_DATASET, keep_content: bool = False
) -> DataFrame:
    """JSON files exactly two partition folders below the dataset folder.

    Markers, ``.tmp`` partial files and files at other depths are excluded; any
    ``*.json`` name counts, Spark part files included. ``ingestion_date`` is NULL
    unless the folder value is a valid yyyy-MM-dd; ``ingestion_hour`` keeps its text.
    """
    pattern = snapshot_path_pattern(source, dataset)
    path = F.col("file_path")
    day_text = F.regexp_extract(path, pattern, 1)
    cols = [
        "file_path",
        F.when(day_text.rlike(r"^\d{4}-\d{2}-\d{2}$"), day_text.try_cast("date")).alias("ingestion_date"),
        F.regexp_extract(path, pattern, 2).alias("ingestion_hour"),
        F.regexp_extract(path, pattern, 3).alias("file_name"),
        "modified_at",
        "size_bytes",
    ]
    if keep_content:
        cols.append("content")
    scanned = lake_files.where(path.rlike(pattern)).select(*cols)
    name = F.col("file_name")
    return scanned.where((F.col("ingestion_hour") != "") & (name != ""))


def require_files(scanned: DataFrame) -> DataFrame:
    """Fail, as the loader does, when the lake holds no snapshot file."""
    if scanned.isEmpty():
        raise EmptyLakeError("no snapshot files found in the lake")
    return scanned


def parsed_files(scanned_with_content: DataFrame) -> DataFrame:
    """Scanned files with the parsed document, its parts and the validation status.

    Added columns: ``data`` (ARRAY<VARIANT>), ``ingested_at_utc`` (the metadata value
    as a VARIANT), ``status``. The text stays in ``content``.
    """
    doc = V.one_document(F.col("content"))
    df = scanned_with_content.select(*SCAN_COLUMNS, "content", doc.alias("doc")).select(
        "*",
        F.variant_get("doc", "$.data", "variant").alias("_data_v"),
        F.try_variant_get("doc", "$.data", "array<variant>").alias("data"),
        F.variant_get("doc", "$.metadata", "variant").alias("_meta"),
    )
    df = df.select(
        "*",
        F.try_variant_get("_meta", "$", "map<string,variant>").alias("_meta_map"),
        F.variant_get("_meta", "$.ingested_at_utc", "variant").alias("ingested_at_utc"),
    )
    ts = F.col("ingested_at_utc")
    ts_missing = ts.isNull() | F.is_variant_null(ts) | (F.try_variant_get(ts, "$", "string") == F.lit(""))
    record_not_object = F.exists(
        "data", lambda r: F.try_variant_get(r, "$", "map<string,variant>").isNull()
    )
    status = (
        F.when(F.col("doc").isNull(), F.lit(STATUS_INVALID_JSON))
        .when(F.col("_data_v").isNull(), F.lit(STATUS_INVALID_FORMAT))
        .when(F.col("data").isNull() | F.col("_meta_map").isNull() | ts_missing, F.lit(STATUS_MISSING_FIELDS))
        .when(record_not_object, F.lit(STATUS_INVALID_RECORD))
        .otherwise(F.lit(STATUS_OK))
    )
    return df.select(*SCAN_COLUMNS, "content", "data", "_meta", "ingested_at_utc", status.alias("status"))


def envelope_validation(parsed: DataFrame) -> DataFrame:
    """One row per snapshot file with its validation status.

    The first rule that applies wins: ``invalid_json`` (not exactly one JSON
    document; duplicate keys keep the last value, bare NaN and Infinity are
    numbers), ``invalid_format`` (not an object or no ``data`` key),
    ``missing_fields`` (``data`` not an array; ``metadata`` absent, null or not an
    object; ``ingested_at_utc`` absent, null or empty), ``invalid_record`` (an
    element of ``data`` is not an object), else ``ok``. ``record_count`` is not
    checked and an empty ``data`` array is ``ok``.
    """
    return parsed.select("file_path", "status")


def snapshot_instant(ts_variant: Column) -> Column:
    """The instant that an envelope's time denotes, or NULL."""
    kind = V.json_kind(ts_variant)
    return parse_iso_instant(V.text_value(ts_variant, kind))


def ok_files(parsed: DataFrame) -> DataFrame:
    """Valid envelopes with the ingestion time text and the instant it denotes."""
    ts = F.col("ingested_at_utc")
    kind = V.json_kind(ts)
    return parsed.where(F.col("status") == STATUS_OK).select(
        "*",
        F.coalesce(V.text_value(ts, kind), F.to_json(ts)).alias("ingested_at_text"),
        snapshot_instant(ts).alias("snapshot_at"),
    )


def envelope_times(ok: DataFrame) -> DataFrame:
    """Each valid envelope's ISO-8601 time as a UTC instant, with its UTC date and hour.

    The offset is applied before the date is taken: '2026-03-30T21:30:00-03:00'
    is 2026-03-31, hour 0. Text that is not ISO-8601, or a non-string value,
    gives NULL and ``parse_ok`` false.
    """
    return ok.select(
        "file_path",
        F.col("ingested_at_text").alias("ingested_at_utc"),
        "snapshot_at",
        utc_date("snapshot_at").alias("snapshot_date"),
        utc_hour("snapshot_at").alias("snapshot_hour"),
        F.col("snapshot_at").isNotNull().alias("parse_ok"),
    )


def _record_fields(ok: DataFrame, *carried: str) -> DataFrame:
    """One row per element of ``data`` with each loaded field as a variant and its JSON kind, and some of the file's columns."""
    exploded = ok.select(
        F.col("file_path").alias("source_file"),
        "snapshot_at",
        *carried,
        F.posexplode("data").alias("record_pos", "record"),
    )
    cols = [F.col("source_file"), F.col("record_pos").cast("int").alias("record_pos"), "snapshot_at", *carried]
    for name in LOADED_FIELDS:
        v = V.field(F.col("record"), name)
        cols.append(v.alias(f"v_{name}"))
        cols.append(V.json_kind(v).alias(f"k_{name}"))
    return exploded.select(*cols)


def _typed(fields: DataFrame) -> DataFrame:
    """Typed values of the loaded fields next to their raw variants and kinds."""
    cols = [F.col(c) for c in fields.columns]
    for name, column in TEXT_COLUMNS.items():
        cols.append(V.text_value(F.col(f"v_{name}"), F.col(f"k_{name}")).alias(column))
    for name in DECIMAL_COLUMNS:
        cols.append(V.decimal_value(F.col(f"v_{name}"), F.col(f"k_{name}")).alias(name))
    cols.append(V.rank_value(F.col(f"v_{RANK_COLUMN}"), F.col(f"k_{RANK_COLUMN}")).alias(RANK_COLUMN))
    return fields.select(*cols)


FLAT_COLUMNS = [
    "source_file",
    "record_pos",
    "snapshot_at",
    "coin_id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "total_volume",
    "price_change_percentage_24h",
    "market_cap_rank",
]


def flatten_records(ok: DataFrame) -> DataFrame:
    """One typed row per element of ``data`` with its file lineage and the eight loaded fields.

    Keys are case-sensitive; absent and null fields give NULL; strings pass
    unchanged. Numbers, or strings holding a plain number, become DECIMAL(38,18)
    rounded half away from zero; the rank is rounded to the nearest integer. Bad
    values give NULL here and are listed by :func:`typed_records`. Repeated
    records stay.
    """
    return _typed(_record_fields(ok)).select(*FLAT_COLUMNS)


def whole_records(ok: DataFrame) -> DataFrame:
    """One row per element of ``data``, kept whole as JSON text, with its file, position, time and number of keys."""
    records = ok.select(
        F.col("file_path").alias("source_file"),
        "snapshot_at",
        utc_date("snapshot_at").alias("snapshot_date"),
        F.posexplode("data").alias("record_pos", "v"),
    )
    keys = F.map_keys(F.try_variant_get("v", "$", "map<string,variant>"))
    return records.select(
        "source_file",
        F.col("record_pos").cast("int").alias("record_pos"),
        "snapshot_at",
        "snapshot_date",
        F.size(keys).cast("bigint").alias("fields"),
        F.to_json("v").alias("record"),
    )


def typed_records(ok: DataFrame) -> DataFrame:
    """Every loaded value that cannot take its column type, plus unparseable envelope times.

    One row per bad (file, record, field) with the value as JSON text, and one
    row per file whose ``ingested_at_utc`` does not parse (``record_pos`` NULL).
    Absent fields and JSON null are not bad values; other fields are never reported.
    A bad time goes along as an empty record behind the others, so each file is parsed once.
    """
    ts, empty = F.col("ingested_at_utc"), F.array(F.parse_json(F.lit(None).cast("string")))
    bad_time = F.when(F.col("snapshot_at").isNull(), V.json_text(ts, V.json_kind(ts)))
    files = ok.select("file_path", "snapshot_at", bad_time.alias("time"), F.size("data").alias("n"), F.when(F.col("snapshot_at").isNull(), F.concat("data", empty)).otherwise(F.col("data")).alias("data"))
    is_time = F.col("record_pos") == F.col("n")
    entries = [F.when(is_time, F.struct(F.lit("ingested_at_utc").alias("field"), F.col("time").alias("value")))]
    for name, column in list(TEXT_COLUMNS.items()) + [(n, n) for n in DECIMAL_COLUMNS + [RANK_COLUMN]]:
        v, kind, value = F.col(f"v_{name}"), F.col(f"k_{name}"), F.col(column)
        bad = V.text_is_bad(v, kind) if name in TEXT_COLUMNS else V.value_is_bad(v, kind, value)
        entries.append(F.when(bad, F.struct(F.lit(name).alias("field"), V.json_text(v, kind).alias("value"))))
    found = _typed(_record_fields(files, "time", "n")).select(
        "source_file", F.when(~is_time, F.col("record_pos")).alias("record_pos"), F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("bad")
    )
    return found.select("source_file", "record_pos", "bad.field", "bad.value")


def distinct_ids(data: Column) -> Column:
    """How many different ids the records of one file have."""
    ids = F.transform(data, lambda r: V.text_value(V.field(r, "id"), V.json_kind(V.field(r, "id"))))
    return F.size(F.array_distinct(F.filter(ids, lambda i: i.isNotNull())))


def _bad_fields(record: Column) -> Column:
    """How many of a record's loaded fields hold a value that cannot take its column type."""
    bad = F.lit(0)
    for name in LOADED_FIELDS:
        v = V.field(record, name)
        kind = V.json_kind(v)
        if name in TEXT_COLUMNS:
            wrong = V.text_is_bad(v, kind)
        else:
            wrong = V.value_is_bad(v, kind, V.rank_value(v, kind) if name == RANK_COLUMN else V.decimal_value(v, kind))
        bad = bad + F.when(wrong, 1).otherwise(0)
    return bad


def file_checks(data: Column, snapshot_at: Column) -> tuple[Column, Column]:
    """(null keys, bad values) of one valid file, counted within its own row."""
    no_id = F.size(F.filter(data, lambda r: F.coalesce(V.json_kind(V.field(r, "id")), F.lit("null")) == "null"))
    null_keys = F.when(snapshot_at.isNull(), F.size(data)).otherwise(no_id)
    bad = F.aggregate(data, F.lit(0), lambda n, r: n + _bad_fields(r))
    return null_keys.cast("bigint"), (bad + F.when(snapshot_at.isNull(), 1).otherwise(0)).cast("bigint")


def load_constraints(ok: DataFrame) -> DataFrame:
    """Per valid file: records, null keys, bad values and whether the file may be loaded.

    A file is accepted only when no record has a NULL key (``id`` absent or null,
    or every record when the envelope time does not parse) and no value is bad, an
    ``id`` that is not a string included. The check runs before anything is written, so
    a file loads whole or not at all.
    """
    null_keys, bad_values = file_checks(F.col("data"), F.col("snapshot_at"))
    out = ok.select(F.col("file_path").alias("source_file"), F.size("data").cast("bigint").alias("records"), null_keys.alias("null_keys"), bad_values.alias("bad_values"))
    return out.withColumn("accepted", F.expr("null_keys = 0 AND bad_values = 0"))


def load_summary(ok: DataFrame) -> DataFrame:
    """Per valid file: the length of ``data`` (repeats and null ids included) and the stated count.

    ``metadata_record_count`` is the envelope's ``record_count`` when it is an
    integer, else NULL; the two may differ without error.
    """
    rc = F.variant_get("_meta", "$.record_count", "variant")
    kind = F.schema_of_variant(rc)
    as_int = F.when(
        kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | (kind.startswith("DECIMAL") & kind.endswith(",0)")),
        F.try_variant_get(rc, "$", "bigint"),
    )
    return ok.select(
        F.col("file_path").alias("source_file"),
        F.size("data").cast("bigint").alias("record_count"),
        as_int.alias("metadata_record_count"),
    )


def batch_duplicate_keys(flat: DataFrame) -> DataFrame:
    """(coin_id, snapshot_at) keys occurring more than once among valid lake records.

    ``winner_file``/``winner_pos`` name the row an upsert keeps: greatest
    source_file, then greatest record_pos. ``max_by`` over a struct keeps this a
    partial aggregation, so a key repeated in many files never gathers in one task.
    """
    keyed = flat.where(F.col("coin_id").isNotNull() & F.col("snapshot_at").isNotNull())
    grouped = keyed.groupBy("coin_id", "snapshot_at").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("source_file").alias("files"),
        F.max(F.struct("source_file", "record_pos")).alias("winner"),
    )
    return grouped.where(F.col("occurrences") > 1).select(
        "coin_id",
        "snapshot_at",
        "occurrences",
        "files",
        F.col("winner.source_file").alias("winner_file"),
        F.col("winner.record_pos").alias("winner_pos"),
    )


def newest_folder(scanned: DataFrame) -> tuple:
    """(ingestion_date, ingestion_hour) of the newest partition folder; one small aggregate."""
    row = scanned.agg(F.max(F.struct("ingestion_date", "ingestion_hour")).alias("f")).first()
    if row is None or row.f is None:
        raise EmptyLakeError("no snapshot files found in the lake")
    return row.f.ingestion_date, row.f.ingestion_hour


def envelope_instants(scanned_with_content: DataFrame) -> DataFrame:
    """The instant of each file's envelope time, NULL without one; no record is looked at."""
    stamp = F.variant_get(V.one_document(F.col("content")), "$.metadata.ingested_at_utc", "variant")
    stamped = scanned_with_content.select("file_path", stamp.alias("ingested_at_utc"))
    return stamped.select("file_path", snapshot_instant(F.col("ingested_at_utc")).alias("snapshot_at"))


def stamp_time(parsed: DataFrame) -> Column:
    """A file's run time: the first compact stamp in its name, else its envelope time to the second."""
    envelope_time = snapshot_instant(F.col("ingested_at_utc"))
    truncated = F.timestamp_seconds(F.floor(F.unix_micros(envelope_time) / F.lit(1_000_000)))
    return F.coalesce(file_stamp_time(F.col("file_name")), truncated)


def latest_snapshot(scanned_with_content: DataFrame) -> DataFrame:
    """The files of the newest run inside the newest date and hour folder.

    Folders compare by ingestion_date, then ingestion_hour as text; only the
    listing is needed for that, so just the newest folder's files are parsed.
    Within it a file's time is the first compact stamp in its name, else its
    envelope time truncated to the second; a file with neither counts as newest,
    so validation fails on it rather than an older file loading silently. Every
    file tied on the greatest time is kept: pages of one run share it.
    modified_at plays no part.
    """
    day, hour = newest_folder(scanned_with_content)
    in_folder = scanned_with_content.where(
        F.col("ingestion_date").eqNullSafe(F.lit(day).cast("date")) & F.col("ingestion_hour").eqNullSafe(F.lit(hour))
    )
    envelope = in_folder.select(
        "file_path",
        "file_name",
        F.variant_get(V.one_document(F.col("content")), "$.metadata.ingested_at_utc", "variant").alias(
            "ingested_at_utc"
        ),
    )
    timed = envelope.select("file_path", stamp_time(envelope).alias("stamp_time"))
    # Rank key: a missing time ranks above every time.
    rank = F.struct(F.col("stamp_time").isNull().alias("missing"), F.col("stamp_time").alias("t"))
    best = timed.agg(F.max(rank).alias("r")).first().r
    if best.missing:
        return timed.where(F.col("stamp_time").isNull())
    return timed.where(F.col("stamp_time") == F.lit(best.t))


def lake_partition_mismatch(ok: DataFrame) -> DataFrame:
    """Valid files whose date or hour folder differs from their envelope time's UTC date and hour.

    The hour folder is read as an integer; a file written with a non-UTC offset
    but foldered in UTC is no mismatch, folders named in local time are.
    """
    parsed_ok = ok.where(F.col("snapshot_at").isNotNull())
    hour = F.col("ingestion_hour").try_cast("int")
    differs = (
        ~F.col("ingestion_date").eqNullSafe(utc_date("snapshot_at"))
        | ~hour.eqNullSafe(utc_hour("snapshot_at"))
    )
    return parsed_ok.where(differs).select("file_path", "ingestion_date", "ingestion_hour", "snapshot_at")


def late_landings(ok: DataFrame, threshold_minutes: int = 60) -> DataFrame:
    """Valid files whose modified_at is more than ``threshold_minutes`` after their envelope time."""
    delay_micros = F.unix_micros("modified_at") - F.unix_micros("snapshot_at")
    parsed_ok = ok.where(F.col("snapshot_at").isNotNull())
    return parsed_ok.where(delay_micros > F.lit(threshold_minutes * 60_000_000)).select(
        "file_path",
        "snapshot_at",
        "modified_at",
        F.floor(delay_micros / F.lit(60_000_000)).cast("bigint").alias("delay_minutes"),
    )


def lake_inventory(parsed: DataFrame) -> DataFrame:
    """Per date and hour folder: files, bytes, valid files, records in them, first and last landing."""
    is_ok = F.col("status") == STATUS_OK
    return parsed.groupBy("ingestion_date", "ingestion_hour").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.count_if(is_ok).alias("ok_files"),
        F.coalesce(F.sum(F.when(is_ok, F.size("data"))), F.lit(0)).cast("bigint").alias("records"),
        F.min("modified_at").alias("first_modified"),
        F.max("modified_at").alias("last_modified"),
    )


def record_field_profile(ok: DataFrame) -> DataFrame:
    """Fields found in lake records: per (field, JSON type), the records and files holding it.

    A key repeated in one object counts once, by its last value; integers,
    fractions, exponent forms and NaN are all 'number'.
    """
    records = ok.select("file_path", F.explode("data").alias("record"))
    entries = records.select(
        "file_path", F.explode(F.try_variant_get("record", "$", "map<string,variant>")).alias("field", "value")
    )
    typed = entries.select("file_path", "field", V.json_kind(F.col("value")).alias("json_type"))
    return typed.groupBy("field", "json_type").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("file_path").alias("files")
    )


def lake_relative_path(source_file: Column) -> Column:
    """A stored source path from its first 'raw/' on, so the lake root's spelling does not matter."""
    pos = F.instr(source_file, "raw/")
    return F.when(pos > 0, F.substring(source_file, pos, F.lit(1 << 30)))
