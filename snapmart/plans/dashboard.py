"""The dashboard's reports, served from a warehouse's stored mart.

The newest dates are known from the table's own list of dates, so a report reads only the
folders of the days it shows, however long the history.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from snapmart.operators import reports
from snapmart.operators import warehouse as W
from snapmart.session import configure_session
from snapmart.sources.dated_table import DATE_COLUMN


def _opened(spark: SparkSession, warehouse: str | W.Warehouse) -> W.Warehouse:
    configure_session(spark)
    return W.Warehouse(warehouse) if isinstance(warehouse, str) else warehouse


def latest_day_rows(spark: SparkSession, warehouse: str | W.Warehouse) -> DataFrame:
    """All mart rows of the latest stored day; none of an empty mart."""
    wh = _opened(spark, warehouse)
    return W.read_mart(spark, wh, sorted(wh.mart.places(spark))[-1:])


def top_market_cap(spark: SparkSession, warehouse: str | W.Warehouse) -> DataFrame:
    """The ten rows of the latest day with the highest peak market cap."""
    return reports.top_market_cap(latest_day_rows(spark, warehouse))


def price_history(spark: SparkSession, warehouse: str | W.Warehouse, rows: int = 100) -> DataFrame:
    """The newest rows of the price history, newest day first; only the days that fill them are read and sorted."""
    wh = _opened(spark, warehouse)
    counts = sorted(wh.mart.read(spark).groupBy(DATE_COLUMN).count().collect(), reverse=True)  # from the files' footers
    before = accumulate((r["count"] for r in counts), initial=0)
    days = [r[DATE_COLUMN] for r, n in zip(counts, before) if n < rows]
    return reports.price_history(W.read_mart(spark, wh, days)).limit(rows)
