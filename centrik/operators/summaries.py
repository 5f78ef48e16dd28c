"""Small weighted summaries of points, which can be clustered in their place.

Points are gathered in cells: boxes in space, each with its weight, its mean
and its squared deviations from that mean in every coordinate. Two summaries
side by side are a summary of both, and a summary that is too long is reduced by
gathering its cells again, so any number of points is merged and reduced as a
tree, in little memory.

Each cell stands as two points, one spread to either side of its mean, which
keeps its mean and deviations. The cost of any centroids (squared distances to
the nearest) is therefore exact, except in cells that a border between two
clusters cuts.
"""

from __future__ import annotations

import heapq
import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrik.functions.kernels import features_matrix

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need no package

CELL_SCHEMA = "weight double, mean array<double>, deviations array<double>"
CELLS = 2500
BLOCK = 200_000  # cells that are reduced at once; a small block costs nearly as much as a large one
MERGING_TASKS = 16


def reduce_cells(cells: np.ndarray, limit: int) -> np.ndarray:
    """At most `limit` cells in place of the given ones.

    A cell is a row: its weight, its mean, its squared deviations. All start in
    one box; the box that deviates most is cut at its mean, across its widest
    coordinate, until there are enough boxes or each holds equal means only.
    """
    dim = (cells.shape[1] - 1) // 2
    weight, mean = cells[:, 0], cells[:, 1 : dim + 1]
    boxes: list[tuple[float, int, int, float, np.ndarray]] = []
    done: list[np.ndarray] = []
    number = itertools.count()  # decides between boxes that deviate equally

    def add(rows: np.ndarray) -> None:
        w, x = weight[rows], mean[rows]
        if (x == x[0]).all():
            done.append(rows)
            return
        centre = w @ x / w.sum()
        apart = w @ (x - centre) ** 2
        # not below the smallest value, where rounding could put the mean of close values
        widest = int(np.argmax(np.where(x.min(axis=0) < x.max(axis=0), apart, -1.0)))
        cut = max(centre[widest], np.nextafter(x[:, widest].min(), np.inf))
        heapq.heappush(boxes, (-apart.sum(), next(number), widest, min(cut, x[:, widest].max()), rows))

    if len(cells):
        add(np.arange(len(cells)))
    while boxes and len(boxes) + len(done) < limit:
        _, _, axis, cut, rows = heapq.heappop(boxes)
        low = mean[rows, axis] < cut
        add(rows[low])
        add(rows[~low])
    groups = done + [box[-1] for box in boxes]
    out = np.empty((len(groups), cells.shape[1]))
    for i, rows in enumerate(groups):
        w, x = weight[rows], mean[rows]
        centre = x[0] + w @ (x - x[0]) / w.sum()
        out[i, 0], out[i, 1 : dim + 1] = w.sum(), centre
        out[i, dim + 1 :] = cells[rows, dim + 1 :].sum(axis=0) + w @ (x - centre) ** 2
    return out


def _summary_kernel(limit: int):
    """Arrow function: cells in, at most `limit` cells out of each task. Blocks
    are merged like the digits of a counter, so that each cell is gathered
    again only as often as the number of blocks doubles."""

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels: dict[int, np.ndarray] = {}
        waiting: list[np.ndarray] = []

        def settle() -> None:
            block, level = reduce_cells(np.concatenate(waiting), limit), 0
            waiting.clear()
            while level in levels:
                block, level = reduce_cells(np.concatenate([levels.pop(level), block]), limit), level + 1
            levels[level] = block

        for batch in batches:
            if batch.num_rows:
                parts = [features_matrix(batch.column(name)) for name in ("mean", "deviations")]
                waiting.append(np.column_stack([batch.column("weight").to_numpy(), *parts]))
                if sum(map(len, waiting)) >= BLOCK:
                    settle()
        if waiting:
            settle()
        if levels:
            cells = reduce_cells(np.concatenate(list(levels.values())), limit)
            dim = (cells.shape[1] - 1) // 2
            lists = [pa.array(list(part), pa.list_(pa.float64())) for part in (cells[:, 1 : dim + 1], cells[:, dim + 1 :])]
            yield pa.RecordBatch.from_arrays([pa.array(cells[:, 0]), *lists], names=["weight", "mean", "deviations"])

    return fn


def point_cells(points: DataFrame) -> DataFrame:
    """Each point of `features` as a cell of weight 1."""
    return points.select(
        F.lit(1.0).alias("weight"),
        F.col("features").alias("mean"),
        F.transform("features", lambda _: F.lit(0.0)).alias("deviations"),
    )


def summarise(cells: DataFrame, limit: int = CELLS) -> DataFrame:
    """At most `limit` cells that stand for all the given ones.

    Every task sends at most `limit` cells on, first to a few merging tasks and
    then to one, which hold a block at a time. No cells give none.
    """
    kernel = _summary_kernel(limit)
    own = cells.mapInArrow(kernel, CELL_SCHEMA)
    merged = own.repartition(MERGING_TASKS).mapInArrow(kernel, CELL_SCHEMA)
    return merged.repartition(1).mapInArrow(kernel, CELL_SCHEMA)


def cell_points(cells: DataFrame) -> DataFrame:
    """Weighted points (features, weight), two for a cell and one where all its
    points are the same."""
    spread = F.transform("deviations", lambda v: F.sqrt(v / F.col("weight")))
    same = F.forall("deviations", lambda v: v == 0)
    sides = F.when(same, F.array(F.lit(0.0))).otherwise(F.array(F.lit(-1.0), F.lit(1.0)))
    placed = cells.select("weight", "mean", spread.alias("spread"), sides.alias("sides"))
    return placed.select("*", F.explode("sides").alias("side")).select(
        F.zip_with("mean", "spread", lambda m, s: m + s * F.col("side")).alias("features"),
        (F.col("weight") / F.size("sides")).alias("weight"),
    )
