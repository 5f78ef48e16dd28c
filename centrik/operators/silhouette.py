"""The mean silhouette of a clustering, without comparing points pairwise.

With squared distances, the mean distance from a point x to the n members of
a cluster is |x - mean|^2 + spread, where spread is the members' own mean
squared distance to their mean. Two aggregates of k rows and one last pass
over the points are enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrik.functions.distance import squared_distances
from centrik.operators.kmeans import update_means


def mean_silhouette(assigned: DataFrame, dim: int) -> float | None:
    """Mean over all points of (b - a) / max(a, b), from `features` and `cluster`.

    a is the mean squared distance to the other members of the point's own
    cluster, b the smallest mean squared distance to another cluster. Points
    alone in their cluster count 0; with fewer than two clusters there is no
    silhouette.
    """
    clusters = {r["cluster"]: r for r in update_means(assigned, dim).collect()}
    if len(clusters) < 2:
        return None
    ids = sorted(clusters)
    sizes = F.array(*[F.lit(float(clusters[c]["size"])) for c in ids])
    placed = assigned.select(
        (F.array_position(F.array(*[F.lit(c) for c in ids]), F.col("cluster")) - 1).cast("int").alias("own"),
        squared_distances(F.col("features"), {c: clusters[c]["centroid"] for c in ids}).alias("sq"),
    )
    spread_of = {r["own"]: r["s"] for r in placed.groupBy("own").agg(F.avg(F.get("sq", F.col("own"))).alias("s")).collect()}
    spreads = F.array(*[F.lit(float(spread_of[i])) for i in range(len(ids))])
    reach = F.zip_with("sq", spreads, lambda d, s: d + s)
    n = F.get(sizes, F.col("own"))
    both = placed.select(
        n.alias("n"),
        (F.get(reach, F.col("own")) * n / F.greatest(n - 1, F.lit(1.0))).alias("a"),
        F.array_min(F.transform(reach, lambda d, i: F.when(i != F.col("own"), d))).alias("b"),
    )
    largest = F.greatest("a", "b")
    value = F.when((F.col("n") > 1) & (largest > 0), (F.col("b") - F.col("a")) / largest).otherwise(F.lit(0.0))
    return both.agg(F.avg(value)).collect()[0][0]
