"""A recovery drill: break off a load on purpose, look at what readers see, and start it again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.time import utc_date
from snapmart.operators import warehouse as W
from snapmart.plans.load import opened, raw_upsert
from snapmart.sources.dated_table import DATE_COLUMN, DatedTable


class LoadStopped(RuntimeError):
    """A load that was broken off on purpose."""


class _StoppingTable(DatedTable):
    """A table whose loads stop once they have written half of their dates."""

    def replace(self, rows: DataFrame, dates: Iterable[dt.date], whole: bool = False, emptied: Iterable[dt.date] = ()) -> None:
        some = sorted(dates)[: (len(set(dates)) + 1) // 2]
        self._write(rows.where(F.col(DATE_COLUMN).isin(some)), some)
        raise LoadStopped(f"stopped after writing {len(some)} dates")


@dataclass(frozen=True)
class _StoppingWarehouse(W.Warehouse):
    @property
    def raw(self) -> DatedTable:
        whole = super().raw
        return _StoppingTable(whole.path, whole.ddl)


def _seen(spark: SparkSession, wh: W.Warehouse, reading: str, clock: dt.datetime) -> DataFrame:
    new = F.count_if(F.col("loaded_at") == F.lit(clock).cast("timestamp"))
    by_date = W.read_raw(spark, wh).groupBy(utc_date("snapshot_at").alias("snapshot_date"))
    return by_date.agg(F.count(F.lit(1)).alias("raw_rows"), new.alias("loaded_rows")).select(F.lit(reading).alias("reading"), "*")


def interrupted_load(spark: SparkSession, tables_dir: str, loaded_at: dt.datetime | None = None, warehouse: str | W.Warehouse | None = None) -> DataFrame:
    """Load the lake into raw, break the load off while it writes, and start it again.

    Returns the rows that a reader finds on each date after the stop ('stopped') and after
    the second start ('finished'), and how many of them the load brought. After the stop there
    are none: the table still is what it was.
    """
    wh = opened(spark, tables_dir, warehouse)
    clock = W.load_clock(loaded_at)
    try:
        raw_upsert(spark, tables_dir, clock, _StoppingWarehouse(wh.root))
    except LoadStopped:
        pass
    stopped = _seen(spark, wh, "stopped", clock).checkpoint()
    raw_upsert(spark, tables_dir, clock, wh)
    return stopped.unionByName(_seen(spark, wh, "finished", clock))
