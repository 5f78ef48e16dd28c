"""How many groups the specimens form, found from density alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrik.io import write_parquet
from centrik.operators.components import connected_components
from centrik.operators.neighbours import count_close, cut_space, link_close, nearest_label
from centrik.operators.numbering import running_totals
from centrik.plans.repairs import repaired_points
from centrik.session import new_run_dir

REACH = 0.605  # cm; between two distances that one-decimal measurements can have
LEAST_CLOSE = 5
LEAST_SHARE = 1 / 500


def density_clusters(points: DataFrame, reach: float = REACH, least: int = LEAST_CLOSE, share: float = LEAST_SHARE) -> DataFrame:
    """(id, cluster, core, size) for points (id, features) of one length.

    A point is core if at least `least` points, and at least `share` of all, are
    nearer than `reach`, itself included. Core points that are linked by steps
    below `reach` form a cluster; clusters are numbered from 0 by their smallest
    core id. Another point joins the cluster of its nearest core point within
    reach (ties: the lowest cluster) or none. Equal points are compared once.
    """
    spark = points.sparkSession
    path = new_run_dir(spark, "density-clusters")
    vectors = points.groupBy("features").agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    vectors = spark.read.parquet(write_parquet(vectors, f"{path}/vectors"))
    enough = max(least, (vectors.agg(F.sum("weight")).collect()[0][0] or 0) * share)
    squared = reach * reach
    boxes = cut_space(vectors)
    counted = vectors.join(count_close(vectors, boxes, squared), "id").withColumn("core", F.col("close") >= enough)
    counted = spark.read.parquet(write_parquet(counted, f"{path}/counted"))

    core = counted.where("core").select("id", "features")
    found = spark.read.parquet(write_parquet(connected_components(link_close(core, boxes, squared)), f"{path}/components"))
    numbers = running_totals(found.select("component").distinct().withColumn("one", F.lit(1)), "component", "one", "cluster")
    clusters = found.join(numbers, "component").select("id", "cluster")
    labelled = core.join(clusters, "id").select("id", "features", F.col("cluster").alias("label"))
    others = nearest_label(labelled, counted.where("not core"), boxes, squared).withColumnRenamed("label", "cluster")

    placed = counted.join(clusters.union(others), "id", "left").select("features", "weight", "core", F.col("cluster").cast("int").alias("cluster"))
    placed = spark.read.parquet(write_parquet(placed, f"{path}/placed"))
    sizes = placed.where("cluster is not null").groupBy("cluster").agg(F.sum("weight").alias("size"))
    return points.join(placed.join(sizes, "cluster", "left"), "features").select("id", "cluster", "core", "size")


def specimen_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every specimen's density cluster, none for those that stand apart."""
    points = repaired_points(spark, data_dir).select(F.col("specimen_id").alias("id"), "features")
    return density_clusters(points).withColumnRenamed("id", "specimen_id")
