"""The plane that shows most of the spread of each group of points."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrik.functions.kernels import features_matrix, group_rows
from centrik.io import write_parquet
from centrik.session import new_run_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need no package

MERGING_TASKS = 64  # tasks that share the partial moments of one group
HELD_VALUES = 4_000_000  # numbers of partial moments that a task holds

Moments = tuple[float, np.ndarray, np.ndarray]  # points, their mean, their products of deviations


def _joined(parts: list[Moments]) -> Moments:
    """Moments of all parts; deviations are taken from means, so that far-off
    groups lose no digits and equal points have no spread at all."""
    n = np.array([p[0] for p in parts])
    means = np.array([p[1] for p in parts])
    mean = means[0] + n @ (means - means[0]) / n.sum()
    apart = means - mean
    return float(n.sum()), mean, sum(p[2] for p in parts) + (apart * n[:, None]).T @ apart


def _moments(x: np.ndarray) -> Moments:
    mean = x[0] + (x - x[0]).mean(axis=0)
    return float(len(x)), mean, (x - mean).T @ (x - mean)


def plane_of(moments: Moments) -> tuple[list[float], list[float], list[float], float | None]:
    """Centre, first and second axis, and the share of the variance they keep
    (None without any). The largest coordinate of an axis is positive; with one
    feature the second axis is zero."""
    _, mean, products = moments
    values, vectors = np.linalg.eigh(products)
    axes = np.zeros((2, len(mean)))
    for i in range(min(2, len(mean))):
        axis = vectors[:, -1 - i]
        size = np.abs(axis)
        first = np.flatnonzero(size >= size.max() * (1 - 1e-9))[0]
        axes[i] = axis if axis[first] > 0 else -axis
    total = float(np.trace(products))
    shown = min(1.0, float(values[-2:].clip(min=0).sum()) / total) if total > 0 else None
    return mean.tolist(), axes[0].tolist(), axes[1].tolist(), shown


def _partial_kernel(group_col: str):
    """Arrow function: points to partial moments, about one row for each group in a task."""

    def rows(held: dict[str, Moments]) -> pa.RecordBatch:
        columns = [
            pa.array(list(held), pa.string()),
            pa.array([m[0] for m in held.values()]),
            pa.array([m[1] for m in held.values()], pa.list_(pa.float64())),
            pa.array([m[2].ravel() for m in held.values()], pa.list_(pa.float64())),
        ]
        return pa.RecordBatch.from_arrays(columns, names=[group_col, "n", "mean", "products"])

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Moments] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            for group, at in group_rows(batch.column(group_col).to_numpy(zero_copy_only=False)).items():
                own = _moments(features_matrix(batch.column("features"), at))
                held[group] = _joined([held[group], own]) if group in held else own
            if sum(m[2].size for m in held.values()) > HELD_VALUES:
                yield rows(held)
                held = {}
        if held:
            yield rows(held)

    return fn


def _group_moments(table: pa.Table) -> Moments:
    return _joined(
        [
            (n, np.array(mean), np.array(products).reshape(len(mean), len(mean)))
            for n, mean, products in zip(*(table.column(c).to_pylist() for c in ("n", "mean", "products")))
        ]
    )


def group_planes(points: DataFrame, group_col: str) -> DataFrame:
    """One row per group: centre, axis1, axis2, shown.

    Each task reduces its points to moments; those of a group are merged by up
    to `MERGING_TASKS` tasks before one finishes it, however many points it has.
    """
    moments = f"{group_col} string, n double, mean array<double>, products array<double>"
    partial = points.select(group_col, "features").mapInArrow(_partial_kernel(group_col), moments)

    def merge(table: pa.Table) -> pa.Table:
        n, mean, products = _group_moments(table)
        row = {group_col: table.column(group_col)[0].as_py(), "n": n, "mean": mean.tolist(), "products": products.ravel().tolist()}
        return pa.Table.from_pylist([row])

    def finish(table: pa.Table) -> pa.Table:
        centre, axis1, axis2, shown = plane_of(_group_moments(table))
        kinds = [pa.string()] + [pa.list_(pa.float64())] * 3 + [pa.float64()]
        values = [table.column(group_col)[0].as_py(), centre, axis1, axis2, shown]
        return pa.table([pa.array([v], k) for v, k in zip(values, kinds)], names=[group_col, "centre", "axis1", "axis2", "shown"])

    share = F.pmod(F.spark_partition_id(), F.lit(MERGING_TASKS)).alias("share")
    merged = partial.select("*", share).groupBy(group_col, "share").applyInArrow(merge, moments)
    return merged.groupBy(group_col).applyInArrow(
        finish, f"{group_col} string, centre array<double>, axis1 array<double>, axis2 array<double>, shown double"
    )


def place_on_planes(points: DataFrame, group_col: str) -> DataFrame:
    """Adds x and y, each point's place on its group's plane measured from the
    group's centre, and `shown`, the share of the group's variance they keep.

    The planes are written first, so that Spark knows their size when it
    chooses how to join them.
    """
    planes = points.sparkSession.read.parquet(
        write_parquet(group_planes(points, group_col), new_run_dir(points.sparkSession, "planes"))
    )

    def along(axis: str):
        apart = F.zip_with("features", "centre", lambda v, c: v - c)
        return F.aggregate(F.zip_with(apart, axis, lambda v, a: v * a), F.lit(0.0), lambda total, v: total + v)

    joined = points.join(planes, group_col)
    return joined.select(*points.columns, along("axis1").alias("x"), along("axis2").alias("y"), "shown")
