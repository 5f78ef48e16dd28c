"""Vectorised nearest-centroid kernels for `mapInArrow`.

Used where the unrolled column expressions would grow too large to compile
(many runs, many clusters or many dimensions in one pass) and where every
group of points has its own centroid set and dimension. Each task turns an
Arrow batch of `features` into a NumPy matrix, assigns every point of every
run to its nearest centroid, and emits only partial sums per
(run, cluster, coordinate); Spark then merges the partials with an ordinary
grouped aggregate. Nothing that grows with the data leaves the task.

Distances are accumulated coordinate by coordinate in index order, the same
order as the column expressions, and ties go to the lowest cluster id
(centroids are sorted by id and argmin keeps the first minimum).
"""

from __future__ import annotations

import sys
from collections.abc import Hashable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks receive these functions by value, so Python workers need numpy
# and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTIAL_SCHEMA = "run int, cluster int, j int, value double, cnt long"

_PARTIAL_ARROW = pa.schema(
    [
        ("run", pa.int32()),
        ("cluster", pa.int32()),
        ("j", pa.int32()),
        ("value", pa.float64()),
        ("cnt", pa.int64()),
    ]
)


def pack_runs(runs: Mapping[Hashable, Mapping[int, Sequence[float]]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per run (sorted cluster ids, k x d centroid matrix)."""
    packed = []
    for cents in runs.values():
        ids = sorted(cents)
        packed.append((np.array(ids, dtype=np.int32), np.array([cents[i] for i in ids], dtype=np.float64)))
    return packed


def features_matrix(col: pa.Array, rows: np.ndarray | None = None, dim: int | None = None) -> np.ndarray:
    """Rows of a list<double> Arrow column as an n x d matrix; all must have
    the same length, `dim` if it is given."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    offsets = col.offsets.to_numpy()
    values = col.values.to_numpy(zero_copy_only=False)
    starts, lengths = offsets[:-1], np.diff(offsets)
    if rows is not None:
        starts, lengths = starts[rows], lengths[rows]
    if dim is None:
        dim = int(lengths[0]) if len(lengths) else 0
    if (lengths != dim).any():
        raise ValueError(f"points must have {dim} features each, found {sorted(set(lengths.tolist()))[:5]}")
    idx = starts[:, None] + np.arange(dim)[None, :]
    return values[idx]


def group_rows(values: np.ndarray) -> dict:
    """{group value: row positions} in one sort, whatever the number of groups."""
    order = np.argsort(values, kind="stable")
    uniq, starts = np.unique(values[order], return_index=True)
    bounds = list(starts[1:]) + [len(values)]
    return {u: order[a:b] for u, a, b in zip(uniq.tolist(), starts.tolist(), bounds)}


def nearest_np(x: np.ndarray, ids: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position of nearest centroid, distance) for every row of x."""
    acc = np.zeros((x.shape[0], c.shape[0]))
    for j in range(c.shape[1]):
        diff = x[:, j, None] - c[None, :, j]
        acc += diff * diff
    dist = np.sqrt(acc)
    pos = np.argmin(dist, axis=1)
    return pos, dist[np.arange(x.shape[0]), pos]


def assign_kernel(ids: np.ndarray, centres: np.ndarray):
    """Arrow function: feature arrays to (cluster, distance) of the nearest
    centre, a few thousand rows at a time; null for null features."""

    def fn(col: pa.Array) -> pa.Array:
        known = np.flatnonzero(col.is_valid().to_numpy(zero_copy_only=False))
        cluster, distance = np.zeros(len(col), dtype=np.int32), np.zeros(len(col))
        for a in range(0, len(known), 4096):
            rows = known[a : a + 4096]
            pos, distance[rows] = nearest_np(features_matrix(col, rows, centres.shape[1]), ids, centres)
            cluster[rows] = ids[pos]
        missing = np.ones(len(col), dtype=bool)
        missing[known] = False
        return pa.StructArray.from_arrays([pa.array(cluster, mask=missing), pa.array(distance, mask=missing)], names=["cluster", "distance"])

    return fn


def squared_distances_kernel(centres: np.ndarray):
    """Arrow function: feature arrays to their squared distances to every centre."""

    def fn(col: pa.Array) -> pa.Array:
        x = features_matrix(col, dim=centres.shape[1])
        acc = np.zeros((x.shape[0], centres.shape[0]))
        for j in range(centres.shape[1]):
            diff = x[:, j, None] - centres[None, :, j]
            acc += diff * diff
        offsets = np.arange(0, acc.size + 1, centres.shape[0], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(acc.reshape(-1)))

    return fn


def _partials(run: int, ids: np.ndarray, pos: np.ndarray, dist: np.ndarray, x: np.ndarray):
    k, d = len(ids), x.shape[1]
    cnt = np.bincount(pos, minlength=k)
    tot = np.bincount(pos, weights=dist, minlength=k)
    sums = np.zeros((k, d))
    np.add.at(sums, pos, x)
    live = np.nonzero(cnt)[0]
    n_live = len(live)
    runs = np.full(n_live * (d + 1), run, dtype=np.int32)
    clusters = np.repeat(ids[live], d + 1).astype(np.int32)
    js = np.tile(np.arange(-1, d, dtype=np.int32), n_live)
    values = np.concatenate([tot[live, None], sums[live]], axis=1).reshape(-1)
    cnts = np.zeros((n_live, d + 1), dtype=np.int64)
    cnts[:, 0] = cnt[live]
    return runs, clusters, js, values, cnts.reshape(-1)


def round_kernel(packed: list[tuple[np.ndarray, np.ndarray]]):
    """mapInArrow function: partial (run, cluster, j, value, cnt) rows.

    j = -1 carries the summed distance in `value` and the member count in
    `cnt`; j >= 0 carries the summed coordinate j.
    """

    def fn(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            cols = [[], [], [], [], []]
            x_all = None
            for r, (ids, c) in enumerate(packed):
                if x_all is None or x_all.shape[1] != c.shape[1]:
                    x_all = features_matrix(batch.column("features"), dim=c.shape[1])
                pos, dist = nearest_np(x_all, ids, c)
                for acc, part in zip(cols, _partials(r, ids, pos, dist, x_all)):
                    acc.append(part)
            arrays = [pa.array(np.concatenate(a)) for a in cols]
            yield pa.RecordBatch.from_arrays(
                [arrays[0].cast(pa.int32()), arrays[1].cast(pa.int32()), arrays[2].cast(pa.int32()), arrays[3], arrays[4]],
                schema=_PARTIAL_ARROW,
            )

    return fn


def grouped_round_kernel(group_col: str, packed: Mapping[str, tuple[int, np.ndarray, np.ndarray]]):
    """Like `round_kernel`, but each row only meets the centroid set of its group.

    `packed` maps a group value to (run number, sorted ids, centroid matrix);
    rows of groups without a set are skipped.
    """

    def fn(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            groups = batch.column(group_col).to_numpy(zero_copy_only=False)
            feats = batch.column("features")
            cols = [[], [], [], [], []]
            for g, rows in group_rows(groups).items():
                if g not in packed:
                    continue
                run, ids, c = packed[g]
                x = features_matrix(feats, rows, c.shape[1])
                pos, dist = nearest_np(x, ids, c)
                for acc, part in zip(cols, _partials(run, ids, pos, dist, x)):
                    acc.append(part)
            if not cols[0]:
                continue
            arrays = [pa.array(np.concatenate(a)) for a in cols]
            yield pa.RecordBatch.from_arrays(
                [arrays[0].cast(pa.int32()), arrays[1].cast(pa.int32()), arrays[2].cast(pa.int32()), arrays[3], arrays[4]],
                schema=_PARTIAL_ARROW,
            )

    return fn


PICK_SCHEMA = "run int, key double, id long, features array<double>"

_PICK_ARROW = pa.schema(
    [
        ("run", pa.int32()),
        ("key", pa.float64()),
        ("id", pa.int64()),
        ("features", pa.list_(pa.float64())),
    ]
)


def weighted_pick_kernel(chosen: Mapping[int, np.ndarray], power: float, group_col: str | None = None,
                         groups: Mapping[int, object] | None = None):
    """mapInArrow function for one round of distance-weighted seeding.

    `chosen` maps a run number to the matrix of seeds chosen so far; column
    `u` is an array with each run's keyed uniform draw for the row. Each row's
    key is -ln(u) / D**power (D = distance to the nearest chosen seed; rows at
    D = 0 cannot win). Each batch emits only its smallest key per run, so the
    candidates that reach the final aggregate are one per run per batch.
    A run without seeds yet draws uniformly: the smallest u wins. With
    `group_col`, run r only considers rows whose group is `groups[r]`, and
    column `u` is the row's one draw.
    """

    def fn(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ids = batch.column("_id").to_numpy(zero_copy_only=False)
            feats = batch.column("features")
            gvals = batch.column(group_col).to_numpy(zero_copy_only=False) if group_col else None
            out = [[], [], [], []]
            by_group = group_rows(gvals) if gvals is not None else None
            x, draws = None, batch.column("u")
            if by_group is None:
                draws = draws.flatten().to_numpy().reshape(batch.num_rows, -1)
            else:
                draws = draws.to_numpy()[:, None]
            for r, seeds in chosen.items():
                if by_group is not None:
                    rows = by_group.get(groups[r])
                    if rows is None:
                        continue
                else:
                    rows = np.arange(batch.num_rows)
                if x is None or by_group is not None:
                    x = features_matrix(feats, rows, seeds.shape[1] if len(seeds) else None)
                if len(seeds):
                    acc = np.zeros((len(rows), seeds.shape[0]))
                    for j in range(seeds.shape[1]):
                        diff = x[:, j, None] - seeds[None, :, j]
                        acc += diff * diff
                    d = np.sqrt(acc).min(axis=1)
                else:
                    d = np.ones(len(rows))
                u = draws[rows, 0 if by_group is not None else r]
                ok = d > 0
                if not ok.any():
                    continue
                w = d[ok] if power == 1 else d[ok] ** power
                key = -np.log(u[ok]) / w if len(seeds) else u
                cand_ids = ids[rows][ok]
                best = np.lexsort((cand_ids, key))[0]
                out[0].append(r)
                out[1].append(float(key[best]))
                out[2].append(int(cand_ids[best]))
                out[3].append(x[ok][best].tolist())
            if out[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[0], pa.int32()), pa.array(out[1], pa.float64()), pa.array(out[2], pa.int64()),
                     pa.array(out[3], pa.list_(pa.float64()))],
                    schema=_PICK_ARROW,
                )

    return fn
