"""Frequency-ranked category indexes and 0/1 labels.

A category's index is its rank by row count, most frequent 0, ties broken by
ascending value (code-point order); nulls are not ranked and stay null.
The index table is built from value counts (a small table: one row per
distinct value), written once, and joined back to rows. Up to BROADCAST_VALUES
values it is broadcast, so rows with a very common value stay where they are;
a longer table is joined by shuffle, its values being too many to be all hot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrik.io import write_parquet
from centrik.session import new_run_dir

# Index tables up to this many values are broadcast (some tens of MB).
BROADCAST_VALUES = 500_000


def category_index_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value, n, index) for every non-null value of every column."""
    counts = [
        df.where(F.col(c).isNotNull())
        .groupBy(F.col(c).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(c).alias("column"), "value", "n")
        for c in cols
    ]
    table = reduce(DataFrame.unionByName, counts)
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value"))
    return table.withColumn("index", (F.row_number().over(w) - 1).cast("double"))


def with_category_indexes(df: DataFrame, cols: list[str], table: DataFrame | None = None) -> DataFrame:
    """Adds `<col>_index` (double, null for null) for every column in `cols`."""
    table = table if table is not None else category_index_table(df, cols)
    spark = df.sparkSession
    stored = spark.read.parquet(write_parquet(table, new_run_dir(spark, "category-indexes")))
    small = stored.count() <= BROADCAST_VALUES
    out = df
    for c in cols:
        idx = stored.where(F.col("column") == F.lit(c)).select(
            F.col("value").alias(f"_v_{c}"), F.col("index").alias(f"{c}_index")
        )
        out = out.join(F.broadcast(idx) if small else idx, F.col(c) == F.col(f"_v_{c}"), "left").drop(f"_v_{c}")
    return out
