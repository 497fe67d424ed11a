"""Connected components of links between rows, and tables written between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.session import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a step's rows to the shared scratch folder and read them from there.

    It cuts the lineage, survives lost executors and tells the planner the real size, so
    that later joins broadcast only what is small and split keys that are hot.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest id reachable from each node of the links (a, b).

    Alternates two steps until nothing changes: every node tells its larger neighbours
    the smallest id it knows, then its smaller ones. Both shorten paths, so the number of
    rounds grows with the logarithm of the longest one. Each step is a minimum per node,
    never a gathered neighbourhood.
    """
    pairs = lambda df, a, b: df.select(F.expr(a).alias("a"), F.expr(b).alias("b")).where("a != b").distinct()
    links = stored(pairs(links, "greatest(a, b)", "least(a, b)"), "links")
    seen = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen = now
        both = links.union(links.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "least")
        links = stored(pairs(both.join(least, "a").where("b > a"), "b", "m"), "links")
        least = stored(links.groupBy("a").agg(F.min("b").alias("m")), "least")
        joined = links.join(least, "a")
        links = stored(pairs(joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(joined.select("a", "m")), "a", "b"), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
