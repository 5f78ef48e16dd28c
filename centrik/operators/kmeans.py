"""Lloyd's k-means as DataFrame jobs.

Rules of a round (they are what the scores and iteration counts mean):

* every point goes to its nearest centroid (Euclidean; ties to the lowest id);
* every centroid that won points moves to the coordinate-wise mean of its
  members; a centroid that won nothing vanishes for good and the other ids
  stay as they are;
* the round's score is the sum over non-empty clusters of the mean distance
  of the members to the centroid they were assigned to (not SSE, and it may
  rise from one round to the next);
* the fit stops after the round in which no surviving centroid moved (no
  coordinate changed by more than ``tol * max(1, |old|)``) or after
  ``max_iter`` rounds; the stopping round counts.

With ``tol=0`` a fit stops at exact equality. Its sums are then exact as well, so
that neither the order of the points nor their partitions change any bit of it.

Each round is one Spark job: a vectorised assignment that emits partial sums
per cluster, one small exchange, and k rows back to the driver. The score and the convergence test
are computed from those k rows, so no second pass over the points is needed.
Several independent fits over the same points (restarts, k sweeps) share that
scan: each point is assigned once per run and the aggregate is keyed by
(run, cluster).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrik.functions import exact_sums, kernels
from centrik.functions.distance import nearest, squared_distances

DEFAULT_TOL = 1e-12

Centroids = dict[int, list[float]]

CENTROID_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.IntegerType(), False),
        T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False),
    ]
)


def centroid_dim(centroids: Mapping[int, Sequence[float]]) -> int:
    """The common length of a centroid set; rejects empty or mixed sets."""
    if not centroids:
        raise ValueError("centroid set is empty")
    dims = {len(v) for v in centroids.values()}
    if len(dims) != 1 or 0 in dims:
        raise ValueError(f"centroids must share one non-zero length, got {sorted(dims)}")
    return dims.pop()


def centroids_frame(spark: SparkSession, centroids: Mapping[int, Sequence[float]]) -> DataFrame:
    """A driver-side centroid set as a (cluster, centroid) DataFrame."""
    rows = [(int(c), [float(x) for x in v]) for c, v in sorted(centroids.items())]
    return spark.createDataFrame(rows, CENTROID_SCHEMA)


def moved(old: Sequence[float], new: Sequence[float], tol: float = DEFAULT_TOL) -> bool:
    """True when some coordinate changed by more than tol * max(1, |old|)."""
    return any(abs(n - o) > tol * max(1.0, abs(o)) for o, n in zip(old, new))


# ---------------------------------------------------------------------------
# Single-step operators
# ---------------------------------------------------------------------------


def assign(points: DataFrame, centroids: Mapping[int, Sequence[float]]) -> DataFrame:
    """Adds `cluster` and `distance` of the nearest centroid to every point.

    A projection only: no join and no shuffle, and one vectorised path for any
    number of features and centroids. Points of another length are an error.
    """
    centroid_dim(centroids)
    a = nearest(F.col("features"), centroids)
    return points.withColumn("_a", a).select(
        *[c for c in points.columns], F.col("_a.cluster").alias("cluster"), F.col("_a.distance").alias("distance")
    )


def distance_matrix(points: DataFrame, centroids: Mapping[int, Sequence[float]], id_col: str = "id") -> DataFrame:
    """(id, cluster, distance) for every point and every centroid.

    Each point's k distances come from one vectorised function, whatever the
    number of coordinates, and are then spread over k rows.
    """
    centroid_dim(centroids)
    ids = F.array(*[F.lit(int(c)) for c in sorted(centroids)])
    pairs = F.arrays_zip(ids.alias("cluster"), squared_distances(F.col("features"), centroids).alias("squared"))
    return points.select(F.col(id_col), F.inline(pairs).alias("cluster", "squared")).select(
        F.col(id_col), "cluster", F.sqrt("squared").alias("distance")
    )


def update_means(assigned: DataFrame, dim: int) -> DataFrame:
    """(cluster, centroid, size): coordinate-wise mean of each non-empty cluster."""
    f = F.col("features")
    sums = [F.sum(f[j]).alias(f"_s{j}") for j in range(dim)]
    agg = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), *sums)
    centroid = F.array(*[F.col(f"_s{j}") / F.col("size") for j in range(dim)])
    return agg.select("cluster", centroid.alias("centroid"), "size")


def centroid_shift(old: DataFrame, new: DataFrame, tol: float = DEFAULT_TOL) -> DataFrame:
    """(cluster, shift, moved, converged) for clusters present in both sets.

    shift is the largest absolute coordinate change; moved flags a change
    above tol * max(1, |old|); converged (on every row) is true when nothing
    moved. Clusters that vanished have no row.
    """
    o = old.select("cluster", F.col("centroid").alias("_old"))
    n = new.select("cluster", F.col("centroid").alias("_new"))
    j = o.join(n, "cluster", "inner")
    diffs = F.zip_with("_old", "_new", lambda a, b: F.abs(b - a))
    limits = F.transform("_old", lambda a: F.lit(tol) * F.greatest(F.lit(1.0), F.abs(a)))
    moved_col = F.exists(F.zip_with(diffs, limits, lambda d, lim: d > lim), lambda x: x)
    out = j.select("cluster", F.array_max(diffs).alias("shift"), moved_col.alias("moved"))
    return out.withColumn("converged", ~F.bool_or("moved").over(Window.partitionBy()))


def cluster_stats(assigned: DataFrame) -> DataFrame:
    """(cluster, size, total_distance, mean_distance) per non-empty cluster."""
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum("distance").alias("total_distance"),
        (F.sum("distance") / F.count(F.lit(1))).alias("mean_distance"),
    )


def intra_cluster_score(assigned: DataFrame) -> DataFrame:
    """One row: the unweighted sum over clusters of the mean member distance."""
    return cluster_stats(assigned).agg(F.sum("mean_distance").alias("score"))


# ---------------------------------------------------------------------------
# The iterative fit
# ---------------------------------------------------------------------------


@dataclass
class Round:
    """What one round computed, from the k aggregate rows it brought back."""

    iteration: int
    assigning: Centroids
    updated: Centroids
    size: dict[int, int]
    total: dict[int, float]
    moved: int

    @property
    def score(self) -> float:
        return sum(self.total[c] / self.size[c] for c in sorted(self.size))

    @property
    def clusters(self) -> int:
        return len(self.size)

    def mean_distance(self, cluster: int) -> float:
        return self.total[cluster] / self.size[cluster]


@dataclass
class KMeansFit:
    """The rounds of one fit and its outcome."""

    seeds: Centroids
    rounds: list[Round] = field(default_factory=list)
    converged: bool = False

    @property
    def iterations(self) -> int:
        return self.rounds[-1].iteration if self.rounds else 0

    @property
    def score(self) -> float:
        return self.rounds[-1].score

    @property
    def centroids(self) -> Centroids:
        """Final centroids: the update made by the last round."""
        return self.rounds[-1].updated if self.rounds else self.seeds

    @property
    def last(self) -> Round:
        return self.rounds[-1]

    def summary_rows(self) -> list[tuple]:
        """(cluster, centroid, size, mean_distance, iterations, score, converged)."""
        last = self.last
        return [
            (c, list(last.updated[c]), last.size[c], last.mean_distance(c), self.iterations, self.score, self.converged)
            for c in sorted(last.updated)
        ]

    def history_rows(self) -> list[tuple]:
        """(iteration, score, clusters, moved) for every round run."""
        return [(r.iteration, r.score, r.clusters, r.moved) for r in self.rounds]


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.IntegerType(), False),
        T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("size", T.LongType(), False),
        T.StructField("mean_distance", T.DoubleType(), False),
        T.StructField("iterations", T.IntegerType(), False),
        T.StructField("score", T.DoubleType(), False),
        T.StructField("converged", T.BooleanType(), False),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType(), False),
        T.StructField("score", T.DoubleType(), False),
        T.StructField("clusters", T.IntegerType(), False),
        T.StructField("moved", T.IntegerType(), False),
    ]
)


def summary_frame(spark: SparkSession, fit: KMeansFit) -> DataFrame:
    return spark.createDataFrame(fit.summary_rows(), SUMMARY_SCHEMA)


def history_frame(spark: SparkSession, fit: KMeansFit) -> DataFrame:
    return spark.createDataFrame(fit.history_rows(), HISTORY_SCHEMA)


def round_aggregates(
    points: DataFrame,
    runs: Mapping[Hashable, Mapping[int, Sequence[float]]],
    dim: int,
) -> dict[Hashable, dict[int, tuple[int, float, list[float]]]]:
    """One pass: for every run, {cluster: (size, total distance, coordinate sums)}.

    Runs are numbered in the plan by position; only k rows per run come back.
    """
    fn = kernels.round_kernel(kernels.pack_runs(runs))
    partials = points.select("features").mapInArrow(fn, kernels.PARTIAL_SCHEMA)
    return _collect_partials(partials, list(runs), lambda _k: dim)


def exact_round_aggregates(
    points: DataFrame, runs: Mapping[Hashable, Mapping[int, Sequence[float]]], dim: int
) -> dict[Hashable, dict[int, tuple[int, Fraction, list[Fraction]]]]:
    """`round_aggregates` without any rounding."""
    partials = points.select("features").mapInArrow(exact_sums.round_kernel(kernels.pack_runs(runs)), exact_sums.ROUND_SCHEMA)
    summed: dict = {}
    for row in exact_sums.merge_digits(partials, "run", "cluster").collect():
        summed.setdefault((row["run"], row["cluster"]), {}).setdefault(row["j"], []).append((row["place"], row["digit"]))
    out: dict = {key: {} for key in runs}
    keys = list(runs)
    for (run, cluster), parts in summed.items():
        [(_, size)] = parts[exact_sums.COUNT]
        total, *sums = (exact_sums.exact_total(parts.get(j, [])) for j in range(exact_sums.DISTANCE, dim))
        out[keys[run]][cluster] = (int(size), total, sums)
    return out


def _collect_partials(partials: DataFrame, keys: list, dim_of) -> dict:
    merged = partials.groupBy("run", "cluster", "j").agg(
        F.sum("value").alias("value"), F.sum("cnt").alias("cnt")
    )
    acc: dict = {k: {} for k in keys}
    for row in merged.collect():
        key = keys[row["run"]]
        c = int(row["cluster"])
        size, total, sums = acc[key].get(c, (0, 0.0, [0.0] * dim_of(key)))
        if row["j"] < 0:
            size, total = int(row["cnt"]), float(row["value"])
        else:
            sums[row["j"]] = float(row["value"])
        acc[key][c] = (size, total, sums)
    return acc


# Most centroid coordinates shipped to the tasks in one pass (32 MB of
# doubles); more groups than that are handled in several passes.
MAX_PASS_VALUES = 4_000_000


def payload_batches(groups: list, size_of, limit: int = MAX_PASS_VALUES) -> list[list]:
    """Splits groups into consecutive batches whose summed size stays under `limit`."""
    out: list[list] = [[]]
    used = 0
    for g in groups:
        n = size_of(g)
        if out[-1] and used + n > limit:
            out.append([])
            used = 0
        out[-1].append(g)
        used += n
    return [b for b in out if b]


def grouped_round_aggregates(
    points: DataFrame, group_col: str, runs: Mapping[str, Mapping[int, Sequence[float]]]
) -> dict[str, dict[int, tuple[int, float, list[float]]]]:
    """One pass for many groups, each with its own centroid set and dimension.

    Only rows of the listed groups are read (the filter reaches the scan and,
    for a table partitioned by group, prunes whole folders). The centroid
    sets travel with the task; when they add up to more than MAX_PASS_VALUES
    coordinates the groups are split over several passes.
    """
    keys = list(runs)
    dims = {g: centroid_dim(runs[g]) for g in keys}
    out: dict = {}
    for batch in payload_batches(keys, lambda g: len(runs[g]) * dims[g]):
        packed = {}
        for i, g in enumerate(batch):
            (ids, c), = kernels.pack_runs({g: runs[g]})
            packed[g] = (i, ids, c)
        fn = kernels.grouped_round_kernel(group_col, packed)
        live = points.where(F.col(group_col).isin(batch)).select(group_col, "features")
        partials = live.mapInArrow(fn, kernels.PARTIAL_SCHEMA)
        out.update(_collect_partials(partials, batch, lambda k: dims[k]))
    return out


def _advance(fit: KMeansFit, current: Centroids, aggs, iteration: int, tol: float) -> Centroids:
    updated = {c: [float(s / size) for s in sums] for c, (size, _, sums) in aggs.items()}
    n_moved = sum(1 for c in updated if moved(current[c], updated[c], tol))
    fit.rounds.append(
        Round(
            iteration=iteration,
            assigning=dict(current),
            updated=updated,
            size={c: a[0] for c, a in aggs.items()},
            total={c: float(a[1]) for c, a in aggs.items()},
            moved=n_moved,
        )
    )
    return updated


def fit_many(
    points: DataFrame,
    seeds: Mapping[Hashable, Mapping[int, Sequence[float]]],
    max_iter: int | None,
    tol: float = DEFAULT_TOL,
    on_round: Callable[[Hashable, KMeansFit], None] | None = None,
    resume: Mapping[Hashable, KMeansFit] | None = None,
) -> dict[Hashable, KMeansFit]:
    """Independent fits over the same points, sharing one scan per round.

    `points` needs an array<double> `features` column. `seeds` maps a run key
    to its starting centroids. `max_iter=None` means no cap. `resume` holds
    fits already partly run (their rounds are kept and continued).
    """
    if max_iter is not None and max_iter < 1:
        raise ValueError("max_iter must be at least 1 (or None for no cap)")
    fits: dict[Hashable, KMeansFit] = {}
    current: dict[Hashable, Centroids] = {}
    dims = set()
    for key, s in seeds.items():
        s = {int(c): [float(x) for x in v] for c, v in s.items()}
        dims.add(centroid_dim(s))
        fit = KMeansFit(seeds=s)
        if resume and key in resume:
            prior = resume[key]
            fit = KMeansFit(seeds=s, rounds=list(prior.rounds), converged=prior.converged)
        fits[key] = fit
        current[key] = fit.centroids
    if len(dims) != 1:
        raise ValueError("all runs must share one dimension")
    dim = dims.pop()

    def active(key) -> bool:
        f = fits[key]
        if f.converged:
            return False
        return max_iter is None or f.iterations < max_iter

    aggregates = round_aggregates if tol else exact_round_aggregates
    cached = points.select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while True:
            live = [k for k in fits if active(k)]
            if not live:
                break
            aggs = aggregates(cached, {k: current[k] for k in live}, dim)
            for k in live:
                if not aggs[k]:
                    raise ValueError("no points to cluster")
                fit = fits[k]
                current[k] = _advance(fit, current[k], aggs[k], fit.iterations + 1, tol)
                fit.converged = fit.last.moved == 0
                if on_round is not None:
                    on_round(k, fit)
    finally:
        cached.unpersist()
    return fits


def fit_kmeans(
    points: DataFrame,
    seeds: Mapping[int, Sequence[float]],
    max_iter: int | None = 20,
    tol: float = DEFAULT_TOL,
    on_round: Callable[[KMeansFit], None] | None = None,
    resume: KMeansFit | None = None,
) -> KMeansFit:
    """One k-means fit from the given starting centroids."""
    cb = (lambda _k, f: on_round(f)) if on_round else None
    fits = fit_many(points, {0: seeds}, max_iter, tol, cb, {0: resume} if resume else None)
    return fits[0]


def final_assignments(points: DataFrame, fit: KMeansFit, use_last_round: bool = True) -> DataFrame:
    """Points with `cluster` and `distance`.

    With `use_last_round` the assignment is the one the last round made (to
    the centroids it assigned with), which is what the fit's sizes, distances
    and score describe. Otherwise points go to the final (updated) centroids.
    """
    cents = fit.last.assigning if use_last_round else fit.centroids
    return assign(points, cents)
