"""Jobs over player heights and weights (raw units, no cleaning)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrik.operators import kmeans as km
from centrik.operators import profiles
from centrik.operators.features import assemble_features
from centrik.plans import fit_reference
from centrik.sources.centroids import load_centroid_set
from centrik.sources.tables import read_table

PLAYER_COLS = ["height_m", "weight_kg"]


def player_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble_features(read_table(spark, data_dir, "players"), PLAYER_COLS, "player_id", "position")


def player_position_clusters(spark: SparkSession, data_dir: str, max_iter: int = 10) -> DataFrame:
    """Fit from set 7053 on height and weight; each cluster's mix of positions."""
    pts = player_points(spark, data_dir)
    fit = km.fit_kmeans(pts, load_centroid_set(spark, data_dir, 7053), max_iter)
    shares = profiles.cluster_label_share(km.final_assignments(pts, fit))
    return shares.select(
        "cluster",
        F.col("label").alias("position"),
        "size",
        "n",
        "pct",
        F.lit(fit.iterations).alias("iterations"),
        F.lit(fit.score).alias("score"),
    )


def iteration_snapshots(points: DataFrame, fit: km.KMeansFit, dims=(0, 1)) -> DataFrame:
    """Per round: every point's cluster and the centroids it was assigned with.

    (iteration, kind, id, cluster, x, y) on two chosen coordinates. All rounds
    are produced from one pass over the points: each point carries one
    assignment per round (the rounds' centroid sets are literal).
    """
    spark = points.sparkSession
    f = F.col("features")
    per_round = F.array(
        *[
            F.struct(F.lit(r.iteration).alias("iteration"), km.nearest(f, r.assigning)["cluster"].alias("cluster"))
            for r in fit.rounds
        ]
    )
    pts = points.select(
        "id", F.explode(per_round).alias("r"), f[dims[0]].alias("x"), f[dims[1]].alias("y")
    ).select(
        F.col("r.iteration").alias("iteration"),
        F.lit("point").alias("kind"),
        F.col("id").cast("long").alias("id"),
        F.col("r.cluster").alias("cluster"),
        "x",
        "y",
    )
    rows = [
        (r.iteration, "centroid", int(c), int(c), float(v[dims[0]]), float(v[dims[1]]))
        for r in fit.rounds
        for c, v in sorted(r.assigning.items())
    ]
    cents = spark.createDataFrame(rows, "iteration int, kind string, id long, cluster int, x double, y double")
    return pts.unionByName(cents)


def kmeans_iteration_snapshots(spark: SparkSession, data_dir: str, max_iter: int = 10) -> DataFrame:
    """Picture data of every round of the set-7053 fit on players."""
    pts = player_points(spark, data_dir)
    fit = km.fit_kmeans(pts, load_centroid_set(spark, data_dir, 7053), max_iter)
    return iteration_snapshots(pts, fit)


# Reference SQL (DuckDB): the set-7053 fit unrolled, then positions per cluster.
PLAYER_POSITION_CLUSTERS_SQL = fit_reference.fit_label_share_sql(
    "pts AS (SELECT player_id AS id, [height_m, weight_kg] AS f, position AS label FROM players"
    " WHERE height_m IS NOT NULL AND weight_kg IS NOT NULL)",
    fit_reference.centroid_set_sql(7053),
    2,
    10,
    "position",
)
