"""The specimens as overlapping normal distributions of their own size and shape."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrik.io import write_parquet
from centrik.operators.mixture import fit_mixture, memberships
from centrik.plans.repairs import repaired_points
from centrik.session import new_run_dir
from centrik.sources.centroids import load_centroid_set

ROUNDS = 100


def specimen_gaussian_mixture(spark: SparkSession, data_dir: str, set_id: int = 7001, rounds: int = ROUNDS, members_dir: str | None = None) -> DataFrame:
    """One row for each component, started from a supplied centroid set.

    Every specimen's membership in each component is written to `members_dir` (a
    new folder if none is named). Specimens with equal measurements are one point.
    """
    points = repaired_points(spark, data_dir)
    start = load_centroid_set(spark, data_dir, set_id)
    clusters = sorted(start)
    vectors = points.groupBy("features").agg(F.count("*").alias("weight"))
    model, log_likelihood = fit_mixture(vectors, np.array([start[c] for c in clusters]), rounds)
    shares = points.select("specimen_id", memberships(F.col("features"), model).alias("shares"))
    ids = F.array(*[F.lit(c) for c in clusters])
    write_parquet(shares.select("specimen_id", F.inline(F.arrays_zip(ids.alias("cluster"), F.col("shares").alias("membership")))), members_dir or new_run_dir(spark, "memberships"))
    rows = [
        (c, float(model.weight[i]), model.mean[i].tolist(), model.covariance[i].reshape(-1).tolist(), log_likelihood)
        for i, c in enumerate(clusters)
    ]
    return spark.createDataFrame(rows, "cluster int, weight double, mean array<double>, covariance array<double>, log_likelihood double")
