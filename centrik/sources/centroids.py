"""Supplied starting-centroid sets.

A centroid set is every row of one `set_id` in a table of
`(set_id, source_table, feature_cols, cluster, centroid)`. Sets are checked as
a whole: one bad centroid rejects its set, so a fit never starts from a
partial or mixed-dimension set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrik.sources.tables import read_table

_FINITE_LIMIT = 1.7976931348623157e308


def is_finite(x: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite; never null."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= F.lit(_FINITE_LIMIT))


def check_centroid_sets(sets: DataFrame) -> DataFrame:
    """Adds `reason` (null for a valid set) to every centroid row.

    Reasons, first that applies: empty_centroid, non_finite, mixed_length,
    duplicate_cluster, feature_count.
    """
    w = Window.partitionBy("set_id")
    n = F.size("centroid")
    per_row = (
        F.when(F.col("centroid").isNull() | (n < 1), F.lit("empty_centroid"))
        .when(~F.forall("centroid", is_finite), F.lit("non_finite"))
    )
    embedding_cols = F.col("feature_cols") == F.array(F.lit("embedding"))
    staged = sets.withColumn("_row_reason", per_row).withColumn("_len", n)
    staged = (
        staged.withColumn("_row_bad", F.min(F.col("_row_reason")).over(w))
        .withColumn("_len_lo", F.min("_len").over(w))
        .withColumn("_len_hi", F.max("_len").over(w))
        .withColumn("_rows", F.count(F.lit(1)).over(w))
        .withColumn("_ids", F.size(F.collect_set("cluster").over(w)))
        .withColumn("_miscounted", F.bool_or(~embedding_cols & (F.col("_len") != F.size("feature_cols"))).over(w))
    )
    reason = (
        F.when(F.col("_row_bad").isNotNull(), F.col("_row_bad"))
        .when(F.col("_len_lo") != F.col("_len_hi"), F.lit("mixed_length"))
        .when(F.col("_ids") != F.col("_rows"), F.lit("duplicate_cluster"))
        .when(F.col("_miscounted"), F.lit("feature_count"))
    )
    return staged.withColumn("reason", reason).drop(
        "_row_reason", "_len", "_row_bad", "_len_lo", "_len_hi", "_rows", "_ids", "_miscounted"
    )


def valid_centroid_sets(sets: DataFrame) -> DataFrame:
    """The centroids of every valid set: set_id, source_table, cluster, centroid."""
    checked = check_centroid_sets(sets)
    return checked.where(F.col("reason").isNull()).select(
        "set_id", "source_table", F.col("cluster").cast("int").alias("cluster"), "centroid"
    )


def rejected_centroid_sets(sets: DataFrame) -> DataFrame:
    """One row per rejected set: set_id and the first reason found."""
    checked = check_centroid_sets(sets)
    return checked.where(F.col("reason").isNotNull()).groupBy("set_id").agg(
        F.min("reason").alias("reason")
    )


def load_centroid_set(spark: SparkSession, data_dir: str, set_id: int) -> dict[int, list[float]]:
    """One validated centroid set as {cluster: vector} on the driver.

    A set holds a handful of centroids, so bringing it to the driver is
    bounded; the fit needs it there to build each round's plan.
    """
    sets = read_table(spark, data_dir, "start_centroids").where(F.col("set_id") == F.lit(set_id))
    checked = check_centroid_sets(sets).collect()
    if not checked:
        raise ValueError(f"centroid set {set_id} not found")
    bad = sorted({r["reason"] for r in checked if r["reason"]})
    if bad:
        raise ValueError(f"centroid set {set_id} is malformed: {', '.join(bad)}")
    return {int(r["cluster"]): [float(x) for x in r["centroid"]] for r in checked}
