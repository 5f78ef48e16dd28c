"""Clustering headerless text files named by a path pattern.

All files that match form one data set. Lines that are no points are set
aside with their reasons, and every job writes its outputs under one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrik.io import write_parquet
from centrik.operators import kmeans as km
from centrik.operators.seeding import seed_random, seed_weighted
from centrik.operators.studies import chained_rounds, restart_study
from centrik.session import new_run_dir
from centrik.sources import point_files as pf

DEFAULT_SEED = 42


def path_points(spark: SparkSession, path: str, file_pattern: str | None, out_dir: str) -> DataFrame:
    """Points (id, features, label) of the matching files, stored under `out_dir`
    next to the rejected lines. Fails if no file matches or no line is valid."""
    if not path:
        raise ValueError("a path is required")
    lines = pf.read_point_folder(spark, path, file_pattern=file_pattern)
    classified = pf.classify_lines(lines, dataset_col=F.lit(path))
    write_parquet(pf.rejected_lines(classified), f"{out_dir}/rejects")
    points = pf.valid_points(classified).select(F.col("point_index").alias("id"), "features", "label")
    stored = spark.read.parquet(write_parquet(points, f"{out_dir}/points"))
    if stored.isEmpty():
        raise ValueError(f"no valid point line in any file of {path} matching {file_pattern or '*'}")
    return stored


def _check_limits(k: int, max_iter: int) -> None:
    if k < 1:
        raise ValueError("k must be at least 1")
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")


def cluster_path(
    spark: SparkSession,
    path: str,
    k: int,
    max_iter: int,
    file_pattern: str | None = None,
    seed: int = DEFAULT_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """One fit from k uniformly drawn points; one row per drawn seed.

    `path` may hold wildcards. With `file_pattern`, files whose names match it
    are taken from any folder below `path`. The assignments and the score
    history are written under `out_dir`. A seed whose cluster vanished has
    size 0 and no centroid.
    """
    _check_limits(k, max_iter)
    out = out_dir or new_run_dir(spark, "cluster-path")
    points = path_points(spark, path, file_pattern, out)
    seeds = seed_random(points, k, seed)
    fit = km.fit_kmeans(points, seeds, max_iter)
    write_parquet(km.final_assignments(points, fit), f"{out}/assignments")
    write_parquet(km.history_frame(spark, fit), f"{out}/history")
    last = fit.last
    rows = [
        (
            c,
            list(seeds[c]),
            last.updated.get(c),
            last.size.get(c, 0),
            last.mean_distance(c) if c in last.size else None,
            fit.iterations,
            fit.score,
            fit.converged,
        )
        for c in sorted(seeds)
    ]
    schema = (
        "cluster int, start array<double>, centroid array<double>, size bigint, mean_distance double,"
        " iterations int, score double, converged boolean"
    )
    return spark.createDataFrame(rows, schema)


def path_experiments(
    spark: SparkSession,
    path: str,
    k: int,
    max_iter: int,
    file_pattern: str | None = None,
    seed: int = DEFAULT_SEED,
    restarts: int = 5,
    chained: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """Independently seeded fits, and fits that each start where the last ended.

    One row per fit with its starting centroids; `mean_score` is the plain mean
    over the fits of the same experiment.
    """
    _check_limits(k, max_iter)
    points = path_points(spark, path, file_pattern, out_dir or new_run_dir(spark, "path-experiments"))
    start = seed_weighted(points, k, seed)
    experiments = {
        "restarts": list(restart_study(points, k, max_iter, "random", restarts, seed).fits.values()),
        "chained": chained_rounds(points, start, max_iter, chained),
    }
    rows = []
    for name, fits in experiments.items():
        mean = sum(f.score for f in fits) / len(fits)
        for run, f in enumerate(fits, 1):
            starts = [list(f.seeds[c]) for c in sorted(f.seeds)]
            rows.append((name, run, starts, f.iterations, f.score, f.converged, mean))
    schema = (
        "experiment string, run int, start array<array<double>>, iterations int, score double,"
        " converged boolean, mean_score double"
    )
    return spark.createDataFrame(rows, schema)
