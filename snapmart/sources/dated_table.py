"""A Parquet table stored by date, in which a load replaces whole dates, all at once or not at all.

Spark replaces the folders of a partitioned table one after the other, so a load that stops
on the way leaves some dates old, some new and one half gone. Here every date has two
places. A load writes to those that are not in use, and then names them in the table's
pointer, one small file that is replaced in a single step. Until then readers see the old
table, whatever the load has written, and a load that starts again writes the same places
anew. What a date held before stays in the other place until its next load, so a query
that is still reading it can finish.

One load at a time may write to a table.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATE_COLUMN = "snapshot_date"
PLACE_COLUMN = "place"


@dataclass(frozen=True)
class DatedTable:
    """A table at a folder; ``ddl`` has its columns, the date among them."""

    path: str
    ddl: str

    def places(self, spark: SparkSession) -> dict[dt.date, int]:
        """The dates that the table holds, and the place in use of each."""
        pointer = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_current.json")
        fs = pointer.getFileSystem(spark._jsc.hadoopConfiguration())
        if not fs.exists(pointer):
            return {}
        stream = fs.open(pointer)
        try:
            text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {dt.date.fromisoformat(day): place for day, place in json.loads(text).items()}

    def folder(self, day: dt.date, place: int) -> str:
        return f"{self.path}/{PLACE_COLUMN}={place}/{DATE_COLUMN}={day}"

    def read(self, spark: SparkSession, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """The table, or some of its dates, whose folders alone are then listed and read."""
        places = self.places(spark)
        folders = [self.folder(d, places[d]) for d in sorted(places if dates is None else set(dates) & set(places))]
        if not folders:
            return spark.createDataFrame([], self.ddl)
        return spark.read.schema(self.ddl).option("basePath", self.path).parquet(*folders).drop(PLACE_COLUMN)

    def replace(self, rows: DataFrame, dates: Iterable[dt.date], whole: bool = False, emptied: Iterable[dt.date] = ()) -> None:
        """Put rows in place of all that their dates hold; with ``whole``, in place of the whole table.

        ``dates`` are those that have rows, ``emptied`` others that have none from now on. The rows may come from the table itself. Each
        date's rows meet in as few tasks as their size asks for, so that a date gets few files.
        """
        spark = rows.sparkSession
        kept = {} if whole else {day: place for day, place in self.places(spark).items() if day not in set(emptied)}
        self._point(spark, kept | self._write(rows, dates))

    def _write(self, rows: DataFrame, dates: Iterable[dt.date]) -> dict[dt.date, int]:
        """Write the rows where no reader looks; returns the place of each date."""
        used = self.places(rows.sparkSession)
        places = {day: int(used.get(day) == 0) for day in sorted(set(dates))}
        if places:
            second = [day for day, place in places.items() if place]
            place = F.when(F.col(DATE_COLUMN).isin(second), 1).otherwise(0) if second else F.lit(0)
            writer = rows.hint("rebalance", DATE_COLUMN).withColumn(PLACE_COLUMN, place).write.partitionBy(PLACE_COLUMN, DATE_COLUMN)
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path)
        return places

    def _point(self, spark: SparkSession, places: dict[dt.date, int]) -> None:
        """Replace the pointer in one step: a new file takes the old one's name."""
        hadoop = spark._jvm.org.apache.hadoop.fs
        pointer, new = hadoop.Path(f"{self.path}/_current.json"), hadoop.Path(f"{self.path}/_current-{uuid.uuid4().hex}.tmp")
        conf = spark._jsc.hadoopConfiguration()
        fs = new.getFileSystem(conf)
        out = fs.create(new)
        out.write(json.dumps({day.isoformat(): place for day, place in sorted(places.items())}).encode())
        out.close()
        rename = spark._jvm.org.apache.hadoop.fs.Options.Rename
        options = spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), conf).rename(fs.makeQualified(new), fs.makeQualified(pointer), options)
