"""Connected components of a table of links.

Every round rewires links towards smaller ids: first each node's larger
neighbours to the smallest one it knows, then its smaller ones (the large-star
and small-star steps of Kiveris et al., 2014). Links end as stars around each
component's smallest id after a number of rounds that grows with the logarithm of
the longest chain. No component is ever brought together in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrik.io import write_parquet
from centrik.session import new_run_dir


def _to_least(links: DataFrame) -> DataFrame:
    """Links from each node's neighbours, and itself, to the least of them; `a` and
    `b` name the node and a neighbour."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b): the smallest id it is linked
    with, directly or through others. A link of an id to itself keeps a lone id."""
    spark = links.sparkSession
    path = new_run_dir(spark, "components")
    nodes = links.select("a").union(links.select("b")).distinct()
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    now = spark.read.parquet(write_parquet(now, f"{path}/links-0"))
    before, n = None, 0
    while True:
        n += 1
        both = now.union(now.select("b", "a"))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = spark.read.parquet(write_parquet(large, f"{path}/large-{n}"))
        moved = _to_least(large)
        small = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(moved.select("a", F.col("least").alias("b")))
        now = spark.read.parquet(write_parquet(small.where("a != b").distinct(), f"{path}/links-{n}"))
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).collect()[0]
        if state == before:
            break
        before = state
    return nodes.withColumnRenamed("a", "id").join(now.withColumnRenamed("a", "id"), "id", "left").select("id", F.coalesce("b", "id").alias("component"))
