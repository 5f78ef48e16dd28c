"""Distance and nearest-centroid column expressions.

Centroid sets are small (k rows collected on the driver each round) and travel
with the plan, so assignment needs no join. Distances come from vectorised
functions, whatever the number of coordinates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from centrik.functions.kernels import assign_kernel, pack_runs, squared_distances_kernel


def nearest(features: Column, centroids: Mapping[int, Sequence[float]]) -> Column:
    """struct<cluster int, distance double> of the nearest centroid, ties to
    the lowest cluster id; null for null features.

    One vectorised function for any number of centroids and coordinates;
    features of another length than the centroids' are an error.
    """
    if not centroids:
        raise ValueError("no centroids to assign to")
    [(ids, centres)] = pack_runs({0: centroids})
    return F.arrow_udf(assign_kernel(ids, centres), "cluster int, distance double")(features)


def squared_distances(features: Column, centroids: Mapping[int, Sequence[float]]) -> Column:
    """array<double> of squared distances to every centroid, in cluster-id order."""
    [(_, centres)] = pack_runs({0: centroids})
    return F.arrow_udf(squared_distances_kernel(centres), "array<double>")(features)
