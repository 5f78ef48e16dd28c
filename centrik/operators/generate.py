"""Synthetic point sets with known clusters, drawn as Spark jobs.

A generation request (spec) names n_points, n_clusters (k), dim, std,
noise_ratio and a seed. Every value is a keyed draw of (seed, purpose, row,
coordinate), so a spec gives the same rows on any cluster layout.

* Centres: each of the k centres takes `dim` distinct values from the grid
  0.0, 0.1, ..., 99.9 (a random order of the 1,000 grid points, cut to dim).
* Points: each point draws its cluster uniformly and gets centre + std * z,
  z independent standard normals (Box-Muller); the label is the cluster.
* Noise: points whose coordinates are `dim` distinct grid values drawn
  uniformly, labelled k.

Rows are produced without a driver loop: every spec is cut into chunks of
at most CHUNK_ROWS indexes, the chunks are spread over the cluster with an
explicit repartition, and each task expands its own chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrik.functions.random import normal, uniform

GRID_SIZE = 1000
GRID_STEP = 10.0
CHUNK_ROWS = 50_000


def spec_reason() -> Column:
    """Why a spec cannot be generated, or null."""
    return (
        F.when(F.col("n_clusters") < 1, F.lit("no_clusters"))
        .when((F.col("dim") < 1) | (F.col("dim") > GRID_SIZE), F.lit("dim_out_of_range"))
        .when(F.col("std") < 0, F.lit("negative_std"))
        .when(F.col("n_points") < 0, F.lit("negative_points"))
        .when(F.col("noise_ratio") < 0, F.lit("negative_noise"))
    )


def valid_specs(specs: DataFrame) -> DataFrame:
    return specs.where(spec_reason().isNull())


def rejected_specs(specs: DataFrame) -> DataFrame:
    return specs.select("spec_id", "name", spec_reason().alias("reason")).where(F.col("reason").isNotNull())


def grid_centres(specs: DataFrame) -> DataFrame:
    """(spec_id, cluster, centre): dim distinct grid values per centre."""
    rows = specs.select("spec_id", "seed", "dim", F.explode(F.sequence(F.lit(0), F.col("n_clusters") - 1)).alias("cluster"))
    order = F.array_sort(
        F.transform(
            F.sequence(F.lit(0), F.lit(GRID_SIZE - 1)),
            lambda g: F.struct(uniform(F.col("seed"), "grid-centre", F.col("cluster"), g).alias("u"), g.alias("g")),
        )
    )
    centre = F.transform(F.slice(order, 1, F.col("dim")), lambda s: s["g"] / F.lit(GRID_STEP))
    return rows.select("spec_id", F.col("cluster").cast("int").alias("cluster"), centre.alias("centre"))


def index_rows(specs: DataFrame, count: Column, name: str, partitions: int) -> DataFrame:
    """One row per spec and index 0..count-1, spread over `partitions` tasks."""
    n = count.cast("long")
    chunks = specs.withColumn("_n", n).where(F.col("_n") > 0).withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / F.lit(CHUNK_ROWS)).cast("long"))),
    )
    # range partitioning of the small chunk table keeps every task's chunks
    # contiguous and in order, so the rows come out in (spec, index) order
    spread = chunks.repartitionByRange(max(1, partitions), "spec_id", "_chunk").sortWithinPartitions(
        "spec_id", "_chunk"
    )
    lo = F.col("_chunk") * F.lit(CHUNK_ROWS)
    hi = F.least(F.col("_n"), lo + F.lit(CHUNK_ROWS)) - 1
    return spread.withColumn(name, F.explode(F.sequence(lo, hi))).drop("_chunk", "_n")


def chunk_count(specs: DataFrame, count: Column) -> int:
    """Total number of chunks: sets how many tasks the rows are spread over."""
    row = specs.select(F.sum(F.ceil(F.greatest(count.cast("double"), F.lit(0.0)) / F.lit(CHUNK_ROWS)))).collect()[0]
    return int(row[0] or 0)


# Centre tables up to this many coordinates (80 MB of doubles) are broadcast.
BROADCAST_CENTRE_VALUES = 10_000_000


def centre_values(specs: DataFrame) -> int:
    """Coordinates in all centres of the specs: sum of n_clusters * dim."""
    row = specs.select(F.sum(F.col("n_clusters").cast("long") * F.col("dim"))).collect()[0]
    return int(row[0] or 0)


def normal_vector(seed: Column, index: Column, dim: Column) -> Column:
    """dim independent standard normals for one row."""
    return F.transform(F.sequence(F.lit(0), dim - 1), lambda j: normal(seed, "z", index, j))


def normal_vectors(specs: DataFrame, partitions: int | None = None) -> DataFrame:
    """(spec_id, index, z) for index 0..n_points-1."""
    n = F.col("n_points")
    parts = partitions or chunk_count(specs, n)
    rows = index_rows(specs.select("spec_id", "seed", "dim", "n_points"), n, "index", parts)
    return rows.select("spec_id", "index", normal_vector(F.col("seed"), F.col("index"), F.col("dim")).alias("z"))


def gaussian_points(specs: DataFrame, partitions: int | None = None) -> DataFrame:
    """(spec_id, point_index, features, label, centre) for every spec's n_points."""
    n = F.col("n_points")
    parts = partitions or chunk_count(specs, n)
    rows = index_rows(
        specs.select("spec_id", "seed", "dim", "std", "n_points", "n_clusters"), n, "point_index", parts
    )
    cluster = F.floor(uniform(F.col("seed"), "cluster", F.col("point_index")) * F.col("n_clusters")).cast("int")
    drawn = rows.select(
        "spec_id",
        "point_index",
        "std",
        cluster.alias("cluster"),
        normal_vector(F.col("seed"), F.col("point_index"), F.col("dim")).alias("z"),
    )
    centres = grid_centres(specs)
    if centre_values(specs) <= BROADCAST_CENTRE_VALUES:
        centres = F.broadcast(centres)
    joined = drawn.join(centres, ["spec_id", "cluster"], "inner")
    features = F.zip_with("centre", "z", lambda m, z: m + F.col("std") * z)
    return joined.select(
        "spec_id",
        "point_index",
        features.alias("features"),
        F.col("cluster").cast("string").alias("label"),
        "centre",
    )


def noise_count() -> Column:
    return F.round(F.col("noise_ratio") * F.col("n_points")).cast("long")


def distinct_grid_values(seed: Column, purpose: str, index: Column, dim: Column) -> Column:
    """dim distinct grid values drawn uniformly without replacement.

    Draws with replacement and keeps first occurrences, which is sampling
    without replacement; the spare draws make a shortfall rare, and a row
    that still comes up short takes a full random order of the grid instead.
    """
    spare = dim + F.floor(dim * dim / F.lit(500)).cast("int") + F.lit(16)
    draws = F.transform(
        F.sequence(F.lit(0), spare - 1),
        lambda j: F.floor(uniform(seed, purpose, index, j) * F.lit(GRID_SIZE)).cast("int"),
    )
    firsts = F.array_distinct(draws)
    order = F.array_sort(
        F.transform(
            F.sequence(F.lit(0), F.lit(GRID_SIZE - 1)),
            lambda g: F.struct(uniform(seed, purpose + "/full", index, g).alias("u"), g.alias("g")),
        )
    )
    full = F.transform(order, lambda s: s["g"])
    picked = F.when(F.size(firsts) >= dim, F.slice(firsts, 1, dim)).otherwise(F.slice(full, 1, dim))
    return F.transform(picked, lambda g: g / F.lit(GRID_STEP))


def noise_points(specs: DataFrame, partitions: int | None = None) -> DataFrame:
    """(spec_id, noise_index, features, label): round(noise_ratio * n) grid points labelled k."""
    n = noise_count()
    parts = partitions or chunk_count(specs, n)
    rows = index_rows(
        specs.select("spec_id", "seed", "dim", "n_points", "n_clusters", "noise_ratio"), n, "noise_index", parts
    )
    feats = distinct_grid_values(F.col("seed"), "noise", F.col("noise_index"), F.col("dim"))
    return rows.select(
        "spec_id",
        "noise_index",
        feats.alias("features"),
        F.col("n_clusters").cast("string").alias("label"),
        "n_points",
    )


def noisy_points(specs: DataFrame) -> DataFrame:
    """Cluster points, then noise points with point_index continuing from n_points."""
    clusters = gaussian_points(specs).select("spec_id", "point_index", "features", "label")
    noise = noise_points(specs).select(
        "spec_id", (F.col("n_points") + F.col("noise_index")).alias("point_index"), "features", "label"
    )
    return clusters.unionByName(noise)


def balanced_points(specs: DataFrame, centre_std: float = 10.0, noise_std: float = 10.0) -> DataFrame:
    """Equal-size clusters around zero-mean Gaussian centres, plus Gaussian noise.

    Per spec: k centres with coordinates N(0, centre_std^2); floor(n_points / k)
    points per cluster (point_index div size is the cluster), each
    centre + std * z; then round(noise_ratio * n_points) noise points with
    coordinates N(0, noise_std^2), labelled k.
    """
    per = F.floor(F.col("n_points") / F.col("n_clusters")).cast("long")
    sized = specs.withColumn("_per", per).withColumn("_cluster_rows", F.col("_per") * F.col("n_clusters"))
    n = F.col("_cluster_rows")
    rows = index_rows(
        sized.select("spec_id", "seed", "dim", "std", "n_clusters", "_per", "_cluster_rows"),
        n,
        "point_index",
        chunk_count(sized, n),
    )
    cluster = (F.col("point_index") / F.col("_per")).cast("long")
    centre = F.transform(
        F.sequence(F.lit(0), F.col("dim") - 1),
        lambda j: F.lit(centre_std) * normal(F.col("seed"), "balanced-centre", cluster, j),
    )
    z = normal_vector(F.col("seed"), F.col("point_index"), F.col("dim"))
    clusters = rows.select(
        "spec_id",
        "point_index",
        F.zip_with(centre, z, lambda m, e: m + F.col("std") * e).alias("features"),
        cluster.cast("string").alias("label"),
    )
    noise_n = noise_count()
    noise_rows = index_rows(
        sized.select("spec_id", "seed", "dim", "n_points", "n_clusters", "noise_ratio", "_cluster_rows"),
        noise_n,
        "noise_index",
        chunk_count(sized, noise_n),
    )
    noise = noise_rows.select(
        "spec_id",
        (F.col("_cluster_rows") + F.col("noise_index")).alias("point_index"),
        F.transform(
            F.sequence(F.lit(0), F.col("dim") - 1),
            lambda j: F.lit(noise_std) * normal(F.col("seed"), "balanced-noise", F.col("noise_index"), j),
        ).alias("features"),
        F.col("n_clusters").cast("string").alias("label"),
    )
    return clusters.unionByName(noise)
