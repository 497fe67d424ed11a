"""The paged market endpoint as a Spark data source, for batch reads and for streams.

``spark.read.format("market_pages")`` requests the pages of every run there is, and
``spark.readStream.format("market_pages")`` those of each new run. A stream's offset is the last run
that it asked for, so one that stops goes on with the next. Each page is a partition of its own: one task
requests it, and again after a failure.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow.fs as pafs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from snapmart.schemas import API_PAGES_DDL
from snapmart.session import full_uri
from snapmart.sources.lake_files import open_root
from snapmart.sources.market_api import RETRIES, Answer, Transport, replay, requested

RUN_FORMAT = "%Y%m%dT%H%M%S.%fZ"  # names of runs, in the order of their times


class Endpoint:
    """Where pages come from: the runs there are, the pages of each, and the answers to requests."""

    def newest(self) -> str:
        """The name of the newest run; empty while there is none."""
        raise NotImplementedError

    def pages(self, after: str, until: str) -> list:
        """What to request for the runs after one and up to another, an item for each page."""
        raise NotImplementedError

    def request(self, page) -> dict:
        """A page's request: run_at, requested_at, vs_currency, page and per_page."""
        return page

    def answer(self, request: dict, attempt: int) -> Answer | None:
        """The answer to a request's n-th try, from 1."""
        raise NotImplementedError


class ScheduledEndpoint(Endpoint):
    """A live endpoint, asked for its first pages once in every interval.

    It tells present prices only, so of the runs missed during a stop just the newest is made up for.
    A run's time is that of the schedule: a run requested again after a stop gets the same files.
    """

    def __init__(self, transport: Transport, pages: int, currency: str = "usd", per_page: int = 250, every: dt.timedelta = dt.timedelta(hours=1)):
        self.answer, self.count, self.currency, self.per_page, self.every = transport, pages, currency, per_page, every

    def newest(self) -> str:
        epoch, now = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), dt.datetime.now(dt.timezone.utc)
        return (now - (now - epoch) % self.every).strftime(RUN_FORMAT)

    def pages(self, after: str, until: str) -> list[dict]:
        at = dt.datetime.strptime(until, RUN_FORMAT).replace(tzinfo=dt.timezone.utc)
        return [{"run_at": at, "requested_at": at, "vs_currency": self.currency, "page": n, "per_page": self.per_page} for n in range(1, self.count + 1)]


class RecordedEndpoint(Endpoint):
    """Answers recorded in files: ``<root>/<run>/<any name>.json`` holds one page's request and, as ``recorded``, its answers.

    Times are ISO-8601 text. A run's folder must be complete when it appears.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = full_uri(spark, root)

    def _names(self, folder: str, kind: pafs.FileType) -> list[str]:
        fs, base = open_root(self.root)
        found = fs.get_file_info(pafs.FileSelector(f"{base}/{folder}", allow_not_found=True))
        return sorted(i.base_name for i in found if i.type == kind and not i.base_name.startswith("."))

    def newest(self) -> str:
        return max(self._names("", pafs.FileType.Directory), default="")

    def pages(self, after: str, until: str) -> list[str]:
        runs = [run for run in self._names("", pafs.FileType.Directory) if after < run <= until]
        return [f"{run}/{name}" for run in runs for name in self._names(run, pafs.FileType.File)]

    def request(self, page: str) -> dict:
        fs, base = open_root(self.root)
        with fs.open_input_stream(f"{base}/{page}", compression=None) as stream:
            request = json.loads(stream.read())
        return request | {name: dt.datetime.fromisoformat(request[name]) for name in ("run_at", "requested_at")}

    def answer(self, request: dict, attempt: int) -> Answer | None:
        return replay(request, attempt)


@dataclass
class _Page(InputPartition):
    number: int
    page: object


class _Pages:
    def __init__(self, endpoint: Endpoint, retries: int, retry_delay: float):
        self.endpoint, self.retries, self.retry_delay = endpoint, retries, retry_delay

    def between(self, after: str, until: str) -> list[_Page]:
        return [_Page(n, page) for n, page in enumerate(self.endpoint.pages(after, until) if until > after else [])]

    def read(self, partition: _Page | None) -> Iterator[tuple]:
        if partition is not None:  # Spark reads one empty partition when there are no pages
            request = self.endpoint.request(partition.page)
            yield partition.number, *requested(request, self.endpoint.answer, self.retries, self.retry_delay)


class PageReader(_Pages, DataSourceReader):
    """Requests the pages of every run there is."""

    def partitions(self) -> list[_Page]:
        return self.between("", self.endpoint.newest())


class PageStreamReader(_Pages, DataSourceStreamReader):
    """Requests the pages of the runs after the last one."""

    def initialOffset(self) -> dict:
        return {"run": ""}

    def latestOffset(self) -> dict:
        return {"run": self.endpoint.newest()}

    def partitions(self, start: dict, end: dict) -> list[_Page]:
        return self.between(start["run"], end["run"])


def register(spark: SparkSession, endpoint: Endpoint, retries: int = RETRIES, retry_delay: float = 120, name: str = "market_pages") -> None:
    """Make an endpoint readable as a format of this session. Rows are the last answers, with the columns of recorded attempts.

    Every evaluation requests the pages again: write or checkpoint what was read before using it twice.
    """
    source_name = name

    class MarketPages(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return API_PAGES_DDL

        def reader(self, schema: StructType) -> PageReader:
            return PageReader(endpoint, retries, retry_delay)

        def streamReader(self, schema: StructType) -> PageStreamReader:
            return PageStreamReader(endpoint, retries, retry_delay)

    spark.dataSource.register(MarketPages)
