"""Requests to the paged market endpoint, over a transport that can be replaced.

A transport is a function of a request (a dict with currency, page, per_page and whatever
else its row holds) and the number of the try, from 1. It returns an :class:`Answer`.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.schemas import API_PAGES_DDL

TIMEOUT_SECONDS = 30
RETRIES = 2
ATTEMPT_TYPES = {
    "fetch_id": pa.int64(), "run_at": pa.timestamp("us", "UTC"), "requested_at": pa.timestamp("us", "UTC"), "vs_currency": pa.string(),
    "page": pa.int32(), "per_page": pa.int32(), "attempt": pa.int32(), "status_code": pa.int32(), "elapsed_ms": pa.int32(), "body": pa.string(),
}


class Answer(NamedTuple):
    """An endpoint's answer; without a status when it gave none in time."""

    status_code: int | None
    body: str | None


Transport = Callable[[dict, int], Answer | None]


def http_transport(base_url: str, timeout: float = TIMEOUT_SECONDS) -> Transport:
    """Requests to a live endpoint: one page of its markets, the greatest capitalisation first."""

    def get(request: dict, attempt: int) -> Answer:
        fields = {"vs_currency": request["vs_currency"], "order": "market_cap_desc", "per_page": request["per_page"], "page": request["page"], "sparkline": "false"}
        try:
            with urllib.request.urlopen(f"{base_url.rstrip('/')}/coins/markets?{urllib.parse.urlencode(fields)}", timeout=timeout) as response:
                return Answer(response.status, response.read().decode("utf-8", "replace"))
        except urllib.error.HTTPError as error:
            return Answer(error.code, error.read().decode("utf-8", "replace"))
        except (TimeoutError, urllib.error.URLError):
            return Answer(None, None)

    return get


def replay(request: dict, attempt: int) -> Answer | None:
    """Recorded answers instead of requests: the row's ``recorded`` ones in their order; None when there is no other."""
    recorded = request["recorded"]
    return Answer(recorded[attempt - 1]["status_code"], recorded[attempt - 1]["body"]) if attempt <= len(recorded) else None


def succeeded(answer: Answer) -> bool:
    """Whether an answer has status 200 and exactly one JSON array as its body."""
    try:
        return answer.status_code == 200 and isinstance(json.loads(answer.body or ""), list)
    except ValueError:
        return False


def requested(request: dict, transport: Transport, retries: int, retry_delay: float) -> tuple:
    """Request one page, again after a failure; returns the last answer as a recorded attempt without its ``fetch_id``."""
    started, clock, sent, last = dt.datetime.now(dt.timezone.utc), time.monotonic(), 0, Answer(None, None)
    while sent <= retries:
        answer = transport(request, sent + 1)
        if answer is None:
            break
        sent, last = sent + 1, answer
        if succeeded(answer):
            break
        if sent <= retries and retry_delay:
            time.sleep(retry_delay)
    at = request.get("requested_at")
    return request["run_at"], at or started, request["vs_currency"], request["page"], request["per_page"], sent, last.status_code, int((time.monotonic() - clock) * 1000), last.body


def fetch_pages(requests: DataFrame, transport: Transport, retries: int = RETRIES, retry_delay: float = 120) -> DataFrame:
    """Request every row's page (run_at, vs_currency, page, per_page), again after a failure, and return the last answers.

    The result has the columns of recorded attempts: ``attempt`` is the number of requests
    sent, and ``requested_at`` the time of the first, or the row's own ``requested_at``. Each page is
    requested by one task. Write the result before using it twice, or pages are requested again.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(0, *requested(request, transport, retries, retry_delay)) for request in batch.to_pylist()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), ATTEMPT_TYPES.values())], list(ATTEMPT_TYPES))

    one_each = requests.repartition(F.col("run_at"), F.col("page"))
    return one_each.mapInArrow(fetch, API_PAGES_DDL).withColumn("fetch_id", F.monotonically_increasing_id())
