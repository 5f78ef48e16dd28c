"""Jobs that draw synthetic cluster data from generation requests (gen_specs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrik.io import write_parquet
from centrik.operators import generate as gen
from centrik.operators import kmeans as km
from centrik.operators import profiles
from centrik.operators.seeding import seed_weighted
from centrik.session import new_run_dir, path_exists
from centrik.sources.point_files import format_point_lines
from centrik.sources.tables import read_table

DEFAULT_SEED = 42


def specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gen_specs")


def grid_cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of every spec that is valid but for its noise ratio, which plays no part."""
    return gen.grid_centres(gen.valid_specs(specs(spark, data_dir).withColumn("noise_ratio", F.lit(0.0))))


def normal_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard normal vectors of every valid spec that asks for no noise."""
    return gen.normal_vectors(gen.valid_specs(specs(spark, data_dir)).where(F.col("noise_ratio") == 0))


def gaussian_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled Gaussian points of every valid spec (noise ignored)."""
    return gen.gaussian_points(gen.valid_specs(specs(spark, data_dir).withColumn("noise_ratio", F.lit(0.0))))


def grid_noise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    noisy = gen.valid_specs(specs(spark, data_dir)).where(F.col("noise_ratio") > 0)
    return gen.noise_points(noisy).select("spec_id", "noise_index", "features", "label")


def balanced_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-size clusters with Gaussian centres and noise for every valid spec."""
    return gen.balanced_points(gen.valid_specs(specs(spark, data_dir)))


def write_spec_folders(points: DataFrame, spec_names: DataFrame, path: str) -> str:
    """Writes `v1,...,vd,label` lines, one folder per spec (by id, then name:
    names may repeat).

    Generated rows already arrive in (spec, point_index) order, each task
    holding a contiguous run; sorting within the task keeps it, so the part
    files of a folder follow point order. Fails if `path` exists.
    """
    spark = points.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"target folder already exists: {path}")
    named = points.join(spec_names, "spec_id", "inner")
    lines = named.sortWithinPartitions("spec_id", "name", "point_index").select(
        "spec_id", "name", format_point_lines(named).alias("value")
    )
    lines.write.mode("errorifexists").partitionBy("spec_id", "name").text(path)
    return path


def generate_set(
    spark: SparkSession, name: str, n: int, k: int, dim: int, std: float, out_dir: str, seed: int = DEFAULT_SEED
) -> str:
    """Draws one clustered point set and writes it as the text folder
    `<out_dir>/<name>.csv`; returns that folder. Fails if it exists."""
    if n < 1 or k < 1 or not 1 <= dim <= gen.GRID_SIZE or std < 0:
        raise ValueError(f"need n >= 1, k >= 1, dim from 1 to {gen.GRID_SIZE} and std >= 0")
    path = f"{out_dir}/{name}.csv"
    if path_exists(spark, path):
        raise FileExistsError(f"target folder already exists: {path}")
    schema = "spec_id long, n_points long, n_clusters int, dim int, std double, seed long"
    points = gen.gaussian_points(spark.createDataFrame([(0, n, k, dim, float(std), seed)], schema))
    lines = points.sortWithinPartitions("point_index").select(format_point_lines(points).alias("value"))
    lines.write.mode("errorifexists").text(path)
    return path


def _generate_files(spark: SparkSession, data_dir: str, noisy: bool) -> DataFrame:
    all_specs = specs(spark, data_dir)
    out = new_run_dir(spark, "generated-noisy" if noisy else "generated")
    write_parquet(gen.rejected_specs(all_specs), f"{out}/rejected_specs")
    chosen = gen.valid_specs(all_specs).where((F.col("noise_ratio") > 0) if noisy else (F.col("noise_ratio") == 0))
    points = gen.noisy_points(chosen) if noisy else gen.gaussian_points(chosen).drop("centre")
    write_spec_folders(points, chosen.select("spec_id", "name"), f"{out}/files")
    return points.select("spec_id", "point_index", "features", "label")


def generate_cluster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian cluster sets of every valid noise-free spec, written as point-file folders."""
    return _generate_files(spark, data_dir, noisy=False)


def generate_noisy_cluster_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster points plus grid noise labelled k for every noisy spec, written as folders."""
    return _generate_files(spark, data_dir, noisy=True)


def generated_cluster_recovery(
    spark: SparkSession, data_dir: str, spec_ids=(511,), seed: int = DEFAULT_SEED, max_iter: int = 20
) -> DataFrame:
    """Generate a known-cluster set, fit k-means with weighted seeding, and
    measure how well the clusters recover the true labels."""
    chosen = gen.valid_specs(specs(spark, data_dir)).where(F.col("spec_id").isin(list(spec_ids)))
    out = None
    for spec in chosen.select("spec_id", "n_clusters", "noise_ratio").collect():
        one = chosen.where(F.col("spec_id") == spec["spec_id"])
        data = gen.noisy_points(one) if spec["noise_ratio"] > 0 else gen.gaussian_points(one)
        stored = spark.read.parquet(
            write_parquet(data.select("point_index", "features", "label"), new_run_dir(spark, "recovery-data"))
        )
        pts = stored.select(F.col("point_index").alias("id"), "features", "label")
        fit = km.fit_kmeans(pts, seed_weighted(pts, int(spec["n_clusters"]), seed), max_iter)
        shares = profiles.cluster_label_share(km.final_assignments(pts, fit))
        rows = shares.select(
            F.lit(spec["spec_id"]).cast("long").alias("spec_id"),
            "cluster",
            "label",
            "n",
            "size",
            "pct",
            F.max("pct").over(Window.partitionBy("cluster")).alias("purity"),
            F.lit(fit.iterations).alias("iterations"),
            F.lit(fit.score).alias("score"),
        )
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        raise ValueError("no valid spec to generate")
    return out
