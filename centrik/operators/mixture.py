"""Overlapping normal distributions fitted to points by expectation-maximisation.

A round is one pass: every task turns its points into each component's summed
memberships, coordinates and products of coordinates, and only these few numbers
are added up and brought back. Points are packed into blocks once, so that a round
does not convert them row by row again.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrik.functions.kernels import features_matrix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RIDGE = 0.001  # added to every variance, so that no component collapses


@dataclass
class Mixture:
    """Weights (k), means (k, d) and covariances (k, d, d)."""

    weight: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray

    def log_densities(self, x: np.ndarray) -> np.ndarray:
        """Natural log of each component's weighted density at each point."""
        out = np.empty((len(x), len(self.weight)))
        for i, (weight, mean, covariance) in enumerate(zip(self.weight, self.mean, self.covariance)):
            root = np.linalg.cholesky(covariance)
            scaled = np.linalg.inv(root) @ (x - mean).T
            out[:, i] = np.log(weight) - np.log(np.diag(root)).sum() - (x.shape[1] * np.log(2 * np.pi) + (scaled**2).sum(axis=0)) / 2
        return out

    def memberships(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's share in every component, and the log of its density."""
        logs = self.log_densities(x)
        most = logs.max(axis=1, keepdims=True)
        whole = most + np.log(np.exp(logs - most).sum(axis=1, keepdims=True))
        return np.exp(logs - whole), whole[:, 0]


def point_blocks(points: DataFrame) -> DataFrame:
    """`features` and `weight` of many points in each row, as the bytes of doubles."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, count = features_matrix(batch.column(0)), batch.column(1).to_numpy()
                rows = [pa.array([values.astype(np.float64).tobytes()], pa.binary()) for values in (x, count)]
                yield pa.RecordBatch.from_arrays(rows, names=["features", "weight"])

    return points.select("features", "weight").mapInArrow(pack, "features binary, weight binary")


def _sums(blocks: DataFrame, share: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], centre: np.ndarray) -> np.ndarray:
    """Weighted sums over all points, in one row: the log densities, then for each
    component its memberships, coordinates and their products, about `centre`."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for features, weight in zip(batch.column(0), batch.column(1)):
                count = np.frombuffer(weight.as_buffer())
                x = np.frombuffer(features.as_buffer()).reshape(len(count), -1)
                member, log = share(x)
                member, x = member.T * count, x - centre
                products = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
                parts = [member.sum(axis=1)[:, None], member @ x, member @ products]
                values = np.append(log @ count, np.concatenate(parts, axis=1).reshape(-1))
                total = values if total is None else total + values
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["place", "value"])

    rows = blocks.mapInArrow(partial, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows)])


def fit_mixture(points: DataFrame, means: np.ndarray, rounds: int, ridge: float = RIDGE) -> tuple[Mixture, float]:
    """A mixture with one component for each starting mean, and the points' mean
    log density under it, after a fixed number of rounds.

    `points` has features and weight (how many points stand there). All components
    start with equal weights and the covariance of all points.
    """
    k, d = means.shape
    cached = point_blocks(points).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centre = np.zeros(d)
        for _ in range(2):  # the second time about the mean, which loses no digits
            _, n, *rest = _sums(cached, lambda x: (np.ones((len(x), 1)), np.zeros(len(x))), centre)
            shift, products = np.array(rest[:d]) / n, np.array(rest[d:]).reshape(d, d) / n
            centre = centre + shift
        start = products - np.outer(shift, shift)
        model = Mixture(np.full(k, 1 / k), means.astype(np.float64), np.repeat(start[None], k, axis=0))
        for _ in range(rounds):
            sums = _sums(cached, model.memberships, centre)[1:].reshape(k, -1)
            size, mean, products = sums[:, 0], sums[:, 1 : d + 1] / sums[:, :1], sums[:, d + 1 :].reshape(k, d, d) / sums[:, 0, None, None]
            model = Mixture(size / n, mean + centre, products - mean[:, :, None] * mean[:, None, :] + ridge * np.eye(d))
        return model, float(_sums(cached, model.memberships, centre)[0] / n)
    finally:
        cached.unpersist()


def memberships(features: Column, model: Mixture) -> Column:
    """array<double>: a point's share in each component."""

    def fn(column: pa.Array) -> pa.Array:
        shares = model.memberships(features_matrix(column))[0]
        return pa.ListArray.from_arrays(pa.array(np.arange(0, shares.size + 1, shares.shape[1], dtype=np.int32)), pa.array(shares.reshape(-1)))

    return F.arrow_udf(fn, "array<double>")(features)
