"""Publishing a table to the SQL warehouse that BI tools read, and reading it back, over JDBC.

Spark's JDBC writer cannot upsert, so the keyed upsert runs in Spark and its
result is published whole: the target table is replaced (``truncate`` keeps its
definition and grants when the database supports it). Writes go out from every
partition in batches; reads are split on the snapshot time into ranges that
run in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    writers: int = 16,
    batch_size: int = 10_000,
) -> None:
    """Replace ``table`` at ``url`` with the rows of ``df``, written by at most ``writers`` connections."""
    (
        df.coalesce(writers)
        .write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties or {})
    )


def read_back(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    split_column: str = "snapshot_at",
    readers: int = 16,
) -> DataFrame:
    """Read ``table`` back in ``readers`` parallel range queries over ``split_column``."""
    props = properties or {}
    bounds = (
        spark.read.jdbc(url, table, properties=props)
        .agg(F.min(split_column).alias("lo"), F.max(split_column).alias("hi"))
        .first()
    )
    if bounds is None or bounds.lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=split_column,
        lowerBound=str(bounds.lo),
        upperBound=str(bounds.hi),
        numPartitions=readers,
        properties=props,
    )
