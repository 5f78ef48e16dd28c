"""Fits from every supplied centroid set on the table it was made for."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrik.operators import kmeans as km
from centrik.operators.silhouette import mean_silhouette
from centrik.plans.connections import deduped
from centrik.sources.centroids import is_finite, valid_centroid_sets
from centrik.sources.tables import read_table


def source_rows(spark: SparkSession, data_dir: str, table: str, cols: list[str]) -> DataFrame:
    """The table a set was made for; connections count once."""
    return deduped(spark, data_dir, cols) if table == "connections" else read_table(spark, data_dir, table)


def usable_features(cols: list[str], dim: int) -> Column:
    """A row's features, null unless all are finite. The single column `embedding`
    is an array of `dim` numbers."""
    features = F.col("embedding").cast("array<double>") if cols == ["embedding"] else F.array(*[F.col(c).cast("double") for c in cols])
    return F.when((F.size(features) == dim) & F.forall(features, is_finite), features)


def source_points(spark: SparkSession, data_dir: str, table: str, cols: list[str], dim: int) -> DataFrame:
    """`features` of the table's usable rows."""
    points = source_rows(spark, data_dir, table, cols).select(usable_features(cols, dim).alias("features"))
    return points.where("features is not null")


def supplied_seeds(spark: SparkSession, data_dir: str) -> tuple[dict, dict]:
    """The columns of every set, and the centroids of every valid (set, table)."""
    sets = read_table(spark, data_dir, "start_centroids")
    cols_of = {r["set_id"]: list(r["feature_cols"]) for r in sets.select("set_id", "feature_cols").distinct().collect()}
    seeds: dict = {}
    for r in valid_centroid_sets(sets).collect():
        seeds.setdefault((r["set_id"], r["source_table"]), {})[r["cluster"]] = list(r["centroid"])
    return cols_of, seeds


def supplied_set_comparison(spark: SparkSession, data_dir: str, max_iter: int = 20) -> DataFrame:
    """Every valid set's fit with its score, squared error and mean silhouette.

    Squared error and silhouette are taken over the assignment to the final
    centroids. A set whose table has no usable row gets 0 points and no results.
    """
    cols_of, seeds = supplied_seeds(spark, data_dir)
    rows = []
    for (set_id, table), start in sorted(seeds.items()):
        dim = km.centroid_dim(start)
        points = source_points(spark, data_dir, table, cols_of[set_id], dim).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n = points.count()
            if n == 0:
                rows.append((set_id, table, 0, None, None, None, None, None, None))
                continue
            fit = km.fit_kmeans(points, start, max_iter)
            placed = km.assign(points, fit.centroids)
            sse = placed.agg(F.sum(F.col("distance") * F.col("distance"))).collect()[0][0]
            silhouette = mean_silhouette(placed, dim)
            rows.append(
                (set_id, table, n, len(fit.centroids), fit.iterations, fit.converged, fit.score, sse, silhouette)
            )
        finally:
            points.unpersist()
    schema = (
        "set_id bigint, source_table string, points bigint, clusters int, iterations int, converged boolean,"
        " score double, sse double, silhouette double"
    )
    return spark.createDataFrame(rows, schema)
