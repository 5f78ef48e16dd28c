"""Sums of doubles that are exact, and so the same in whatever order they are made.

A double is a whole number times a power of two. Cut into 32-bit digits at fixed
places, it can be added up digit by digit in whole numbers, within a batch, a task
and across tasks, without any rounding. Only the finished sum or mean is rounded,
once, to the nearest double. Most columns need two to four digits.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrik.functions.kernels import features_matrix, nearest_np

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DIGIT = 32
LOW = (1 << DIGIT) - 1
COUNT, DISTANCE = -2, -1  # values of `j` that stand for no coordinate


def digits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value's lowest digit, and its three digits from there on
    as a (3, n) array of numbers below 2**33."""
    fraction, exponent = np.frexp(values)
    whole = np.ldexp(fraction, 53).astype(np.int64)
    place, shift = np.divmod(exponent.astype(np.int64) - 53, DIGIT)
    low, high = (whole & LOW) << shift, (whole >> DIGIT) << shift
    return place, np.stack([low & LOW, (low >> DIGIT) + (high & LOW), high >> DIGIT])


def digit_sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact sums of a batch's values by key: keys, places and summed digits."""
    if not len(values):
        return keys, keys, keys
    place, parts = digits(values)
    first = int(place.min())
    width = int(place.max()) - first + len(parts)
    found, at = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(found) * width, dtype=np.int64)
    for n, part in enumerate(parts):
        np.add.at(sums, at * width + place - first + n, part)
    used = np.flatnonzero(sums)
    return found[used // width], used % width + first, sums[used]


def exact_total(summed: Iterable[tuple[int, int]]) -> Fraction:
    """The exact value of summed digits, given as (place, digit)."""
    return sum((Fraction(int(digit)) * Fraction(2) ** (DIGIT * int(place)) for place, digit in summed), Fraction(0))


def exact_means(points: DataFrame, key_col: str) -> DataFrame:
    """(key, size, centroid): the mean of `features` for each value of a column of
    whole numbers, rounded once. The order of rows and their partitions change no
    bit of it.

    Each batch sends one row per key, coordinate and digit to the aggregate.
    Features must be finite and of one length within a key.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                found, code = np.unique(keys[rows], return_inverse=True)
                x = features_matrix(batch.column(1), rows, length)
                at, place, digit = digit_sums((code[:, None] * length + np.arange(length)).reshape(-1), x.reshape(-1))
                columns = [
                    np.append(found[at // length], found),
                    np.append(at % length, np.full(len(found), COUNT)).astype(np.int32),
                    np.append(place, np.full(len(found), length)).astype(np.int32),
                    np.append(digit, np.bincount(code)),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "j", "place", "digit"])

    def mean(parts: pa.Array) -> pa.Array:
        out = []
        for row in parts.to_pylist():
            by_coordinate: dict[int, list] = {}
            for p in row:
                by_coordinate.setdefault(p["j"], []).append((p["place"], p["digit"]))
            [(length, size)] = by_coordinate[COUNT]
            out.append([float(exact_total(by_coordinate.get(j, [])) / int(size)) for j in range(length)])
        return pa.array(out, pa.list_(pa.float64()))

    src = points.select(F.col(key_col).cast("long").alias("key"), "features")
    merged = merge_digits(src.mapInArrow(partial, "key long, j int, place int, digit long"), "key")
    parts = merged.groupBy("key").agg(
        F.sum(F.when(F.col("j") == COUNT, F.col("digit"))).cast("long").alias("size"), F.collect_list(F.struct("j", "place", "digit")).alias("parts")
    )
    return parts.select("key", "size", F.arrow_udf(mean, "array<double>")("parts").alias("centroid"))


def merge_digits(partials: DataFrame, *keys: str) -> DataFrame:
    """Adds up the batches' digits by key, coordinate and place."""
    return partials.groupBy(*keys, "j", "place").agg(F.sum(F.col("digit").cast("decimal(20,0)")).alias("digit"))


ROUND_SCHEMA = "run int, cluster int, j int, place int, digit long"


def round_kernel(packed: list[tuple[np.ndarray, np.ndarray]]) -> Callable:
    """mapInArrow function: each run's points by nearest centroid, as exact sums of
    their coordinates and distances, and their number."""

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, (ids, centres) in enumerate(packed):
                if not batch.num_rows:
                    continue
                x = features_matrix(batch.column(0), dim=centres.shape[1])
                pos, dist = nearest_np(x, ids, centres)
                width = x.shape[1] + 1
                at, place, digit = digit_sums((pos[:, None] * width + np.arange(width)).reshape(-1), np.column_stack([dist, x]).reshape(-1))
                sizes = np.bincount(pos, minlength=len(ids))
                live = np.flatnonzero(sizes)
                columns = [
                    np.full(len(at) + len(live), run),
                    ids[np.append(at // width, live)],
                    np.append(at % width + DISTANCE, np.full(len(live), COUNT)),
                    np.append(place, np.zeros(len(live))),
                ]
                yield pa.RecordBatch.from_arrays([*[pa.array(c.astype(np.int32)) for c in columns], pa.array(np.append(digit, sizes[live]))], names=["run", "cluster", "j", "place", "digit"])

    return fn
