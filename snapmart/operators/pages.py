"""The paged market endpoint as a source: attempts, final responses, records and lake envelopes.

Recorded attempts arrive one row per HTTP attempt. A page's final response is
its highest attempt; it succeeded when the status is 200 and the body parses as
a JSON array. Successful pages become snapshot envelopes
``{"metadata": {source, dataset, ingested_at_utc, record_count}, "data": [...]}``
keyed by the run's time, the earliest request of the run, and named by the
lake's date/hour layout. Every step is a built-in expression or a partial
aggregation over (run, currency, page); no page body passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions.time import iso_utc_text, utc_date, utc_format
from snapmart.functions.values import one_document
from snapmart.schemas import LAKE_DATASET, LAKE_SOURCE

PAGE_KEY = ["run_at", "vs_currency", "page"]
DEFAULT_CURRENCY = "usd"


def body_array(body: Column) -> Column:
    """The body parsed as a VARIANT array, or NULL when it is not exactly one JSON array."""
    v = one_document(body)
    return F.when(F.schema_of_variant(v).startswith("ARRAY"), v)


def attempt_ok(status_code: Column, body: Column) -> Column:
    """An attempt succeeded: status 200 and a JSON array body (an empty one included)."""
    return F.coalesce((status_code == 200) & body_array(body).isNotNull(), F.lit(False))


def final_attempts(api_pages: DataFrame) -> DataFrame:
    """The highest attempt of every (run_at, vs_currency, page), of equal ones the greatest ``fetch_id``, with ``ok``.

    A max over a struct led by the attempt number aggregates partially, so the
    retries of one page never need to meet in one task before being reduced.
    """
    last = api_pages.groupBy(*PAGE_KEY).agg(
        F.max(F.struct("attempt", "fetch_id", "per_page", "status_code", "body")).alias("f")
    )
    return last.select(
        *PAGE_KEY,
        F.col("f.per_page").alias("per_page"),
        F.col("f.attempt").alias("attempt"),
        F.col("f.status_code").alias("status_code"),
        F.col("f.body").alias("body"),
        attempt_ok(F.col("f.status_code"), F.col("f.body")).alias("ok"),
    )


def paged_source(api_pages: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """One row per requested page of a currency with its final response and whether it succeeded."""
    final = final_attempts(api_pages.where(F.col("vs_currency") == F.lit(currency)))
    return final.select("run_at", "page", "per_page", "attempt", "status_code", "body", "ok")


def response_records(source: DataFrame) -> DataFrame:
    """One row per element of each successful body: position, its string 'id' and the element as JSON."""
    elements = F.variant_get(body_array(F.col("body")), "$", "array<variant>")
    ok = source.where("ok").select("run_at", "page", F.posexplode(elements).alias("record_pos", "v"))
    id_v = F.try_variant_get("v", "$.id", "variant")
    is_string = F.schema_of_variant(id_v) == "STRING"
    return ok.select(
        "run_at",
        "page",
        F.col("record_pos").cast("int").alias("record_pos"),
        F.when(is_string, F.try_variant_get(id_v, "$", "string")).alias("id"),
        F.to_json("v").alias("record"),
    )


def run_times(api_pages: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Each run's time: the earliest request among its attempts for the currency."""
    return (
        api_pages.where(F.col("vs_currency") == F.lit(currency))
        .groupBy("run_at")
        .agg(F.min("requested_at").alias("run_time"))
    )


def recorded_requests(api_pages: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """A request for every recorded page of a currency, with its ``recorded`` answers in the order of their attempts."""
    asked = api_pages.where(F.col("vs_currency") == F.lit(currency))
    answers = F.array_sort(F.collect_list(F.struct("attempt", "fetch_id", "status_code", "body")))
    grouped = asked.groupBy(*PAGE_KEY).agg(F.max("per_page").alias("per_page"), answers.alias("recorded"))
    return grouped.join(run_times(api_pages, currency), "run_at").withColumnRenamed("run_time", "requested_at")


def lake_file_path(run_time: Column, page: Column, source: str = LAKE_SOURCE, dataset: str = LAKE_DATASET) -> Column:
    """Path of a page's envelope relative to the lake root, from the run time in UTC."""
    return F.concat(
        F.lit(f"raw/{source}/{dataset}/ingestion_date="),
        utc_format(run_time, "yyyy-MM-dd"),
        F.lit("/ingestion_hour="),
        utc_format(run_time, "HH"),
        F.lit(f"/{dataset}_"),
        utc_format(run_time, "yyyyMMdd'T'HHmmss'Z'"),
        F.lit("_p"),
        F.lpad(page.cast("string"), 5, "0"),
        F.lit(".json"),
    )


def landed_pages(
    api_pages: DataFrame, currency: str = DEFAULT_CURRENCY, source: str = LAKE_SOURCE, dataset: str = LAKE_DATASET
) -> DataFrame:
    """Pages whose final attempt succeeded, with their run time, lake keys and array text.

    Run times are joined to the page keys first, without bodies. The bodies then meet
    them on the page key that they are already grouped on, so they are shuffled once
    and one run's bodies never gather in one task.
    """
    asked = api_pages.where(F.col("vs_currency") == F.lit(currency))
    times = asked.select(*PAGE_KEY).distinct().join(run_times(api_pages, currency), "run_at")
    timed = final_attempts(asked).where("ok").join(times, PAGE_KEY)
    t = F.col("run_time")
    return timed.select(
        "run_at",
        "page",
        lake_file_path(t, F.col("page"), source, dataset).alias("file_path"),
        utc_date(t).alias("ingestion_date"),
        utc_format(t, "HH").alias("ingestion_hour"),
        utc_format(t, "yyyyMMdd'T'HHmmss'Z'").alias("stamp"),
        iso_utc_text(t).alias("ingested_at_utc"),
        F.size(F.variant_get(body_array(F.col("body")), "$", "array<variant>")).cast("bigint").alias("record_count"),
        F.col("body").alias("data"),
    )


def envelope_text(landed: DataFrame, source: str = LAKE_SOURCE, dataset: str = LAKE_DATASET) -> Column:
    """The envelope document of a landed page; the body's array text is kept as received."""
    metadata = F.to_json(
        F.struct(
            F.lit(source).alias("source"),
            F.lit(dataset).alias("dataset"),
            F.col("ingested_at_utc"),
            F.col("record_count"),
        )
    )
    return F.concat(F.lit('{"metadata": '), metadata, F.lit(', "data": '), F.col("data"), F.lit("}"))


def failure_kind(status_code: Column, body: Column) -> Column:
    """'timeout' (no status), 'http_<code>' for another status, 'not_array' for a 200 without an array; else NULL."""
    return (
        F.when(status_code.isNull(), F.lit("timeout"))
        .when(status_code != 200, F.concat(F.lit("http_"), status_code.cast("string")))
        .when(body_array(body).isNull(), F.lit("not_array"))
    )


def page_fetch_failures(api_pages: DataFrame) -> DataFrame:
    """Failed attempts, the kind of failure, and whether a later attempt of the page succeeded.

    The latest successful attempt per page is a small partial aggregate joined
    back on the page key.
    """
    ok = attempt_ok(F.col("status_code"), F.col("body"))
    flagged = api_pages.select("*", ok.alias("_ok"), failure_kind(F.col("status_code"), F.col("body")).alias("failure"))
    last_ok = flagged.where("_ok").groupBy(*PAGE_KEY).agg(F.max("attempt").alias("last_ok_attempt"))
    failed = flagged.where(~F.col("_ok")).join(last_ok, PAGE_KEY, "left")
    return failed.select(
        "fetch_id",
        "run_at",
        "vs_currency",
        "page",
        "attempt",
        "status_code",
        "failure",
        F.coalesce(F.col("last_ok_attempt") > F.col("attempt"), F.lit(False)).alias("recovered"),
    )


def page_retry_outcome(api_pages: DataFrame) -> DataFrame:
    """Per (run_at, vs_currency, page): attempts, final status, success, records and request span."""
    grouped = api_pages.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("attempt", "fetch_id", "status_code", "body")).alias("f"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    succeeded = attempt_ok(F.col("f.status_code"), F.col("f.body"))
    records = F.size(F.variant_get(body_array(F.col("f.body")), "$", "array<variant>")).cast("bigint")
    return grouped.select(
        *PAGE_KEY,
        "attempts",
        F.col("f.status_code").alias("final_status"),
        succeeded.alias("succeeded"),
        F.when(succeeded, records).alias("records"),
        "first_requested_at",
        "last_requested_at",
    )


# Reference SQL (DuckDB) over a view named api_pages.
_OK_SQL = "(CASE WHEN status_code = 200 AND json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)"

PAGE_RETRY_OUTCOME_SQL = f"""
SELECT run_at, vs_currency, page, count(*) AS attempts,
       arg_max(status_code, attempt) AS final_status,
       coalesce(arg_max({_OK_SQL}, attempt), false) AS succeeded,
       CASE WHEN coalesce(arg_max({_OK_SQL}, attempt), false)
            THEN CAST(json_array_length(arg_max(body, attempt)) AS BIGINT) END AS records,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM api_pages GROUP BY run_at, vs_currency, page
"""

PAGE_FETCH_FAILURES_SQL = f"""
WITH a AS (SELECT *, coalesce({_OK_SQL}, false) AS ok FROM api_pages)
SELECT f.fetch_id, f.run_at, f.vs_currency, f.page, f.attempt, f.status_code,
       CASE WHEN f.status_code IS NULL THEN 'timeout'
            WHEN f.status_code <> 200 THEN 'http_' || f.status_code
            ELSE 'not_array' END AS failure,
       EXISTS (SELECT 1 FROM a s WHERE s.ok AND s.run_at = f.run_at AND s.vs_currency = f.vs_currency
               AND s.page = f.page AND s.attempt > f.attempt) AS recovered
FROM a f WHERE NOT f.ok
"""

PAGED_SOURCE_SQL = f"""
SELECT run_at, page, per_page, attempt, status_code, body, coalesce({_OK_SQL}, false) AS ok
FROM (SELECT *, row_number() OVER (PARTITION BY run_at, page ORDER BY attempt DESC, fetch_id DESC) AS rn
      FROM api_pages WHERE vs_currency = 'usd') WHERE rn = 1
"""
