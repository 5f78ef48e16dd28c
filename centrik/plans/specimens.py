"""Jobs over the flower-specimen table and supplied centroid sets.

Points are specimens with all four measurements present, features
[sepal_length, sepal_width, petal_length, petal_width] as stored (no unit
repair) and the species label exactly as stored. Every job takes the data
folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrik.io import write_parquet
from centrik.operators import kmeans as km
from centrik.operators import profiles
from centrik.operators.features import assemble_features, pair_or_null, with_unique_id
from centrik.operators.fit_state import load_fit, save_round
from centrik.operators.models import fit_ml_kmeans
from centrik.operators.seeding import seed_random, seed_weighted, seeds_frame
from centrik.operators.studies import (
    chained_rounds,
    cluster_count_sweep,
    restart_study,
    run_seed,
    squared_errors,
    stopped_at,
)
from centrik.plans import fit_reference
from centrik.session import new_run_dir
from centrik.sources.centroids import load_centroid_set
from centrik.sources.tables import read_table

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
DEFAULT_SEED = 42


def specimen_points(spark: SparkSession, data_dir: str, cols=MEASUREMENTS) -> DataFrame:
    """Points (id, features, label) from specimens with the given columns present."""
    return assemble_features(read_table(spark, data_dir, "specimens"), cols, "specimen_id", "species")


def _as_specimens(points: DataFrame) -> DataFrame:
    return points.withColumnRenamed("id", "specimen_id")


# --- feature preparation ----------------------------------------------------


def assemble_specimen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustering input: the four measurements as one array, with the species."""
    return _as_specimens(specimen_points(spark, data_dir))


def select_sepal_petal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sepal pair and petal pair per specimen; a pair is null if either value is."""
    s = read_table(spark, data_dir, "specimens")
    return s.select(
        "specimen_id",
        pair_or_null("sepal_length", "sepal_width").alias("sepal"),
        pair_or_null("petal_length", "petal_width").alias("petal"),
        F.col("species").alias("label"),
    )


def tag_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique 64-bit row id per specimen, written once so it stays stable."""
    s = read_table(spark, data_dir, "specimens").select("specimen_id")
    path = write_parquet(with_unique_id(s), new_run_dir(spark, "specimen-row-ids"))
    return spark.read.parquet(path)


# --- single steps against a supplied set ---------------------------------


def _assigned(spark: SparkSession, data_dir: str, set_id: int = 7001) -> DataFrame:
    cents = load_centroid_set(spark, data_dir, set_id)
    return km.assign(specimen_points(spark, data_dir), cents)


def centroid_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from every specimen point to every centroid of set 7001."""
    cents = load_centroid_set(spark, data_dir, 7001)
    return _as_specimens(km.distance_matrix(specimen_points(spark, data_dir), cents))


def assign_nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every specimen point with its nearest centroid of set 7001 and the distance."""
    return _as_specimens(_assigned(spark, data_dir)).select(
        "specimen_id", "features", "label", "cluster", "distance"
    )


def attach_cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored (point, cluster, distance) rows joined back to coordinates and labels.

    The assignments are written on their own first, as a fit would store
    them, then joined to the points on specimen_id.
    """
    assigned = _as_specimens(_assigned(spark, data_dir)).select("specimen_id", "cluster", "distance")
    stored = spark.read.parquet(write_parquet(assigned, new_run_dir(spark, "specimen-assignments")))
    pts = _as_specimens(specimen_points(spark, data_dir))
    return stored.join(pts, "specimen_id", "inner").select(
        "specimen_id", "cluster", "distance", "features", "label"
    )


def update_centroid_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """New centroids: coordinate-wise mean of every non-empty cluster of set 7001."""
    return km.update_means(_assigned(spark, data_dir), len(MEASUREMENTS))


def centroid_shift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which centroids of set 7001 move in one update, and whether none did."""
    old = km.centroids_frame(spark, load_centroid_set(spark, data_dir, 7001))
    new = update_centroid_means(spark, data_dir)
    return km.centroid_shift(old, new)


def cluster_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return km.cluster_stats(_assigned(spark, data_dir))


def intra_cluster_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return km.intra_cluster_score(_assigned(spark, data_dir))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.cluster_sizes(_assigned(spark, data_dir))


def cluster_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.cluster_label_counts(_assigned(spark, data_dir))


def cluster_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.cluster_label_share(_assigned(spark, data_dir))


def approx_distance_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of member distance per cluster (set 7001).

    percentile_approx keeps a bounded sketch per cluster and merges partial
    sketches, so a huge cluster never has to fit in one task.
    """
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], accuracy)
    return (
        _assigned(spark, data_dir)
        .groupBy("cluster")
        .agg(q.alias("q"))
        .select("cluster", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


# --- fits from supplied seeds -----------------------------------------------


def fit_from_set(
    spark: SparkSession,
    points: DataFrame,
    data_dir: str,
    set_id: int,
    max_iter: int,
    out_dir: str | None = None,
) -> km.KMeansFit:
    """Fit from a supplied centroid set; optionally write centroids and assignments."""
    fit = km.fit_kmeans(points, load_centroid_set(spark, data_dir, set_id), max_iter)
    if out_dir:
        write_fit_outputs(spark, points, fit, out_dir)
    return fit


def write_fit_outputs(spark: SparkSession, points: DataFrame, fit: km.KMeansFit, out_dir: str) -> None:
    """Final centroids, per-point final assignments and the per-round history."""
    write_parquet(km.summary_frame(spark, fit), f"{out_dir}/centroids")
    write_parquet(km.final_assignments(points, fit).drop("features"), f"{out_dir}/assignments")
    write_parquet(km.history_frame(spark, fit), f"{out_dir}/history")


def kmeans_fit_supplied_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit from set 7014 (its far-off centroid vanishes), max 20 rounds."""
    pts = specimen_points(spark, data_dir)
    fit = fit_from_set(spark, pts, data_dir, 7014, 20, new_run_dir(spark, "kmeans-fit"))
    return km.summary_frame(spark, fit)


def kmeans_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, surviving clusters and moved centroids per round, from set 7001."""
    fit = fit_from_set(spark, specimen_points(spark, data_dir), data_dir, 7001, 20)
    return km.history_frame(spark, fit)


def specimen_sepal_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = specimen_points(spark, data_dir, ["sepal_length", "sepal_width"])
    return km.summary_frame(spark, fit_from_set(spark, pts, data_dir, 7027, 20))


def specimen_petal_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = specimen_points(spark, data_dir, ["petal_length", "petal_width"])
    return km.summary_frame(spark, fit_from_set(spark, pts, data_dir, 7040, 20))


def resume_fit(
    spark: SparkSession,
    points: DataFrame,
    seeds: dict[int, list[float]],
    state_dir: str,
    max_iter: int,
    stop_after: int | None = None,
) -> km.KMeansFit:
    """Run or continue a fit whose rounds are saved under `state_dir`.

    Every round is saved as it finishes; a restart loads the latest saved
    round and carries on. `stop_after` ends the run early (as a stop would).
    """
    prior = load_fit(spark, state_dir, seeds)
    cap = max_iter if stop_after is None else min(max_iter, stop_after)
    if prior is not None and (prior.converged or prior.iterations >= cap):
        return prior
    return km.fit_kmeans(
        points, seeds, cap, on_round=lambda f: save_round(spark, state_dir, f), resume=prior
    )


def resume_kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit from set 7001 (saved state after 0 rounds), saving every round and
    resuming from the latest saved round, to convergence or 20 rounds."""
    pts = specimen_points(spark, data_dir)
    seeds = load_centroid_set(spark, data_dir, 7001)
    fit = resume_fit(spark, pts, seeds, new_run_dir(spark, "kmeans-state"), 20)
    return km.summary_frame(spark, fit)


def kmeans_chained_rounds(spark: SparkSession, data_dir: str, rounds: int = 10, max_iter: int = 3) -> DataFrame:
    """Warm-start chain from set 7001: per round iterations, score and the mean score."""
    fits = chained_rounds(specimen_points(spark, data_dir), load_centroid_set(spark, data_dir, 7001), max_iter, rounds)
    mean = sum(f.score for f in fits) / len(fits)
    rows = [(i + 1, f.iterations, f.score, mean) for i, f in enumerate(fits)]
    schema = "round int, iterations int, score double, mean_score double"
    return spark.createDataFrame(rows, schema)


# --- seeding and restart studies --------------------------------------------


def seed_random_centroids(spark: SparkSession, data_dir: str, k: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    return seeds_frame(spark, seed_random(specimen_points(spark, data_dir), k, seed))


def seed_weighted_centroids(spark: SparkSession, data_dir: str, k: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    return seeds_frame(spark, seed_weighted(specimen_points(spark, data_dir), k, seed, power=1.0))


def seed_weighted_centroids_squared(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    return seeds_frame(spark, seed_weighted(specimen_points(spark, data_dir), k, seed, power=2.0))


def kmeans_restart_study(
    spark: SparkSession, data_dir: str, init: str = "random", runs: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Independently seeded fits (k=3, 20 rounds max): per run and the mean score."""
    study = restart_study(specimen_points(spark, data_dir), 3, 20, init, runs, seed)
    schema = "run int, init string, iterations int, score double, converged boolean, mean_score double"
    return spark.createDataFrame(study.rows(), schema)


def seeding_method_comparison(spark: SparkSession, data_dir: str, runs: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Random against distance-weighted seeding: mean iterations and scores."""
    pts = specimen_points(spark, data_dir)
    rows = []
    for init in ("random", "weighted"):
        fits = restart_study(pts, 3, 20, init, runs, seed).fits.values()
        scores = [f.score for f in fits]
        rows.append(
            (
                init,
                len(scores),
                sum(f.iterations for f in fits) / len(scores),
                sum(scores) / len(scores),
                min(scores),
                max(scores),
            )
        )
    schema = "init string, runs int, mean_iterations double, mean_score double, min_score double, max_score double"
    return spark.createDataFrame(rows, schema)


def best_restart_centroids(spark: SparkSession, data_dir: str, runs: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Centroids of the lowest-scoring of several weighted-seeded fits."""
    study = restart_study(specimen_points(spark, data_dir), 3, 20, "weighted", runs, seed)
    best_run, best = min(study.fits.items(), key=lambda kv: (kv[1].score, kv[0]))
    rows = [
        (best_run, c, list(best.last.updated[c]), best.last.size[c], best.last.mean_distance(c), best.score)
        for c in sorted(best.last.updated)
    ]
    schema = "run int, cluster int, centroid array<double>, size bigint, mean_distance double, score double"
    return spark.createDataFrame(rows, schema)


def cluster_count_sweep_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """For k = 1..10: iterations, surviving clusters, score and SSE of a
    weighted-seeded fit (20 rounds max). SSE is to the final centroids and is
    computed for all ten fits in one more pass."""
    pts = specimen_points(spark, data_dir)
    ks = list(range(1, 11))
    fits = cluster_count_sweep(pts, ks, 20, seed)
    sse = squared_errors(pts, fits)
    rows = [(k, fits[k].iterations, fits[k].last.clusters, fits[k].score, sse[k]) for k in ks]
    return spark.createDataFrame(rows, "k int, iterations int, clusters int, score double, sse double")


def cluster_count_sweep_random(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The sweep over k = 1..10 from uniformly drawn rows, each k with its own
    draw; `seed_ids` names the rows a fit started from."""
    pts = specimen_points(spark, data_dir)
    seeds = {k: seed_random(pts, k, run_seed(seed, k)) for k in range(1, 11)}
    fits = km.fit_many(pts, seeds, 20)
    sse = squared_errors(pts, fits)
    rows = [
        (k, [s.source_ids[c] for c in sorted(s)], fits[k].iterations, fits[k].last.clusters, fits[k].score, sse[k])
        for k, s in seeds.items()
    ]
    schema = "k int, seed_ids array<bigint>, iterations int, clusters int, score double, sse double"
    return spark.createDataFrame(rows, schema)


def kmeans_fit_tolerance(
    spark: SparkSession, data_dir: str, tolerances=(0.0001, 0.001, 0.01), set_id: int = 7014, max_iter: int = 20
) -> DataFrame:
    """What stopping at a relative tolerance gives and saves, per tolerance.

    All rules see the same rounds and only differ in where they stop, so one
    fit to the exact rule holds every other fit as its first rounds.
    """
    exact = km.fit_kmeans(specimen_points(spark, data_dir), load_centroid_set(spark, data_dir, set_id), max_iter)
    rows = []
    for tol in tolerances:
        fit = stopped_at(exact, tol)
        saved = exact.iterations - fit.iterations
        rows += [
            (float(tol), *row, exact.iterations, exact.score, saved) for row in fit.summary_rows()
        ]
    schema = (
        "tolerance double, cluster int, centroid array<double>, size bigint, mean_distance double, iterations int,"
        " score double, converged boolean, exact_iterations int, exact_score double, iterations_saved int"
    )
    return spark.createDataFrame(rows, schema)


# --- Spark ML k-means -------------------------------------------------------------


def ml_kmeans_fit(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Spark ML k-means (k=3, k-means|| seeding, 20 iterations, tol 1e-4) on
    specimens; every point with its nearest returned centre."""
    pts = specimen_points(spark, data_dir)
    model = fit_ml_kmeans(pts, 3, seed)
    return _as_specimens(model.assign(pts)).select("specimen_id", "cluster", "distance", "centre")


SPECIMEN_CSV_SCHEMA = T.StructType(
    [
        T.StructField("specimen_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("sepal_length", T.DoubleType()),
        T.StructField("sepal_width", T.DoubleType()),
        T.StructField("petal_length", T.DoubleType()),
        T.StructField("petal_width", T.DoubleType()),
        T.StructField("species", T.StringType()),
    ]
)


def ml_kmeans_label_profile(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Species mix of each Spark ML k-means cluster (k=3).

    The specimens are read with their declared schema, tagged with a unique
    row id, and the per-row predictions are written out before profiling.
    """
    spec = spark.read.schema(SPECIMEN_CSV_SCHEMA).parquet(f"{data_dir}/specimens.parquet")
    tagged = with_unique_id(spec, "row_uid")
    pts = assemble_features(tagged, MEASUREMENTS, "row_uid", "species")
    model = fit_ml_kmeans(pts, 3, seed)
    predictions = model.assign(pts).select(F.col("id").alias("row_uid"), "cluster", "distance", "label")
    stored = spark.read.parquet(write_parquet(predictions, new_run_dir(spark, "ml-kmeans-predictions")))
    return profiles.cluster_label_share(stored)


# --- reference SQL (DuckDB, tables as views under their names) ----------------------

_POINTS_AND_SET_7001 = """
WITH pts AS (
  SELECT specimen_id, [sepal_length, sepal_width, petal_length, petal_width] AS f, species AS label
  FROM specimens
  WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL
    AND petal_length IS NOT NULL AND petal_width IS NOT NULL
),
c AS (SELECT cluster, centroid AS c FROM start_centroids WHERE set_id = 7001),
d AS (
  SELECT specimen_id, cluster,
         sqrt((f[1]-c[1])*(f[1]-c[1]) + (f[2]-c[2])*(f[2]-c[2])
              + (f[3]-c[3])*(f[3]-c[3]) + (f[4]-c[4])*(f[4]-c[4])) AS distance
  FROM pts, c
),
a AS (
  SELECT p.specimen_id, p.f AS features, p.label, d.cluster, d.distance
  FROM pts p JOIN d USING (specimen_id)
  QUALIFY row_number() OVER (PARTITION BY p.specimen_id ORDER BY d.distance, d.cluster) = 1
),
stats AS (
  SELECT cluster, count(*) AS size, sum(distance) AS total_distance, sum(distance) / count(*) AS mean_distance
  FROM a GROUP BY cluster
),
counts AS (SELECT cluster, label, count(*) AS n FROM a GROUP BY cluster, label),
means AS (
  SELECT cluster,
         [sum(features[1]) / count(*), sum(features[2]) / count(*),
          sum(features[3]) / count(*), sum(features[4]) / count(*)] AS centroid,
         count(*) AS size
  FROM a GROUP BY cluster
)
"""

ASSEMBLE_SPECIMEN_FEATURES_SQL = _POINTS_AND_SET_7001 + "SELECT specimen_id, f AS features, label FROM pts"

SELECT_SEPAL_PETAL_FEATURES_SQL = """
SELECT specimen_id,
       CASE WHEN sepal_length IS NOT NULL AND sepal_width IS NOT NULL THEN [sepal_length, sepal_width] END AS sepal,
       CASE WHEN petal_length IS NOT NULL AND petal_width IS NOT NULL THEN [petal_length, petal_width] END AS petal,
       species AS label
FROM specimens
"""

CENTROID_DISTANCE_MATRIX_SQL = _POINTS_AND_SET_7001 + "SELECT specimen_id, cluster, distance FROM d"

ASSIGN_NEAREST_CENTROID_SQL = _POINTS_AND_SET_7001 + "SELECT specimen_id, features, label, cluster, distance FROM a"

ATTACH_CLUSTER_MEMBERS_SQL = _POINTS_AND_SET_7001 + "SELECT specimen_id, cluster, distance, features, label FROM a"

UPDATE_CENTROID_MEANS_SQL = _POINTS_AND_SET_7001 + "SELECT cluster, centroid, size FROM means"

CLUSTER_DISTANCE_STATS_SQL = _POINTS_AND_SET_7001 + "SELECT cluster, size, total_distance, mean_distance FROM stats"

INTRA_CLUSTER_SCORE_SQL = _POINTS_AND_SET_7001 + "SELECT sum(mean_distance) AS score FROM stats"

CLUSTER_SIZES_SQL = _POINTS_AND_SET_7001 + "SELECT cluster, size FROM stats"

CLUSTER_LABEL_COUNTS_SQL = _POINTS_AND_SET_7001 + "SELECT cluster, label, n FROM counts"

CLUSTER_LABEL_SHARE_SQL = _POINTS_AND_SET_7001 + """
SELECT cluster, label, sum(n) OVER (PARTITION BY cluster) AS size, n,
       n * 100.0 / sum(n) OVER (PARTITION BY cluster) AS pct
FROM counts
"""

CENTROID_SHIFT_CHECK_SQL = _POINTS_AND_SET_7001 + """,
shift AS (
  SELECT o.cluster,
         greatest(abs(m.centroid[1] - o.c[1]), abs(m.centroid[2] - o.c[2]),
                  abs(m.centroid[3] - o.c[3]), abs(m.centroid[4] - o.c[4])) AS shift,
         (abs(m.centroid[1] - o.c[1]) > 1e-12 * greatest(1.0, abs(o.c[1]))
          OR abs(m.centroid[2] - o.c[2]) > 1e-12 * greatest(1.0, abs(o.c[2]))
          OR abs(m.centroid[3] - o.c[3]) > 1e-12 * greatest(1.0, abs(o.c[3]))
          OR abs(m.centroid[4] - o.c[4]) > 1e-12 * greatest(1.0, abs(o.c[4]))) AS moved
  FROM c o JOIN means m USING (cluster)
)
SELECT cluster, shift, moved, NOT bool_or(moved) OVER () AS converged FROM shift
"""

KMEANS_FIT_SUPPLIED_SEEDS_SQL = fit_reference.fit_summary_sql(
    fit_reference.specimen_points_sql(MEASUREMENTS), fit_reference.centroid_set_sql(7014), 4, 20
)

KMEANS_SCORE_HISTORY_SQL = fit_reference.fit_history_sql(
    fit_reference.specimen_points_sql(MEASUREMENTS), fit_reference.centroid_set_sql(7001), 4, 20
)

SPECIMEN_SEPAL_CLUSTERS_SQL = fit_reference.fit_summary_sql(
    fit_reference.specimen_points_sql(["sepal_length", "sepal_width"]), fit_reference.centroid_set_sql(7027), 2, 20
)

SPECIMEN_PETAL_CLUSTERS_SQL = fit_reference.fit_summary_sql(
    fit_reference.specimen_points_sql(["petal_length", "petal_width"]), fit_reference.centroid_set_sql(7040), 2, 20
)

RESUME_KMEANS_FIT_SQL = fit_reference.fit_summary_sql(
    fit_reference.specimen_points_sql(MEASUREMENTS), fit_reference.centroid_set_sql(7001), 4, 20
)
