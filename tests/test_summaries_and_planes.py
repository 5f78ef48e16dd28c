"""Weighted summaries of points, and planes that show most of a point set's spread."""

import numpy as np
import pyarrow as pa
import pytest

from centrik.operators import summaries
from centrik.operators.principal import place_on_planes
from centrik.operators.summaries import CELLS, cell_points, point_cells, reduce_cells, summarise
from centrik.plans.planes import point_set_plane
from centrik.session import new_run_dir
from centrik.sources.centroids import load_centroid_set
from centrik.sources.connections import read_connections
from centrik.streaming.connections import TRAFFIC_COLS, stream_summary


def cost(x, weight, centres):
    return float(weight @ ((x[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1))


def fit(x, weight, centres, rounds=10):
    for _ in range(rounds):
        near = ((x[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([np.average(x[near == c], axis=0, weights=weight[near == c]) for c in np.unique(near)])
    return centres


def summary_arrays(df):
    rows = np.array([[r[c] for c in (*TRAFFIC_COLS, "weight")] for r in df.collect()])
    return rows[:, :4], rows[:, 4]


def test_reduced_cells_keep_weight_mean_and_deviations():
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(size=(3000, 3)), np.full((500, 3), 0.1)])
    cells = np.column_stack([np.ones(len(x)), x, np.zeros_like(x)])
    small = reduce_cells(reduce_cells(cells, 400), 40)
    assert len(small) == 40
    assert small[:, 0].sum() == len(x)
    np.testing.assert_allclose(small[:, 0] @ small[:, 1:4], x.sum(axis=0))
    squares = small[:, 0] @ small[:, 1:4] ** 2 + small[:, 4:].sum(axis=0)
    np.testing.assert_allclose(squares, (x**2).sum(axis=0))
    assert len(reduce_cells(cells[-500:], 40)) == 1
    assert len(reduce_cells(cells[:0], 40)) == 0
    close = np.array([[1.0, v, 0.0] for v in (1.0, np.nextafter(1.0, 2), 1.0)])
    assert len(reduce_cells(close, 40)) == 2


def test_summary_of_few_points_is_those_points(spark):
    rows = [([1.0, 2.0],), ([1.0, 2.0],), ([5.0, -1.0],)]
    points = spark.createDataFrame(rows, "features array<double>")
    found = {tuple(r["features"]): r["weight"] for r in cell_points(summarise(point_cells(points))).collect()}
    assert found == {(1.0, 2.0): 2.0, (5.0, -1.0): 1.0}
    assert cell_points(summarise(point_cells(points.where("false")))).collect() == []


def test_many_points_are_gathered_in_few_steps(monkeypatch):
    steps = []
    monkeypatch.setattr(summaries, "reduce_cells", lambda cells, limit: steps.append(len(cells)) or reduce_cells(cells, limit))
    x = np.random.default_rng(5).normal(size=(100_000, 2))
    columns = [pa.array(np.ones(len(x))), *[pa.array(list(c), pa.list_(pa.float64())) for c in (x, np.zeros_like(x))]]
    batch = pa.RecordBatch.from_arrays(columns, names=["weight", "mean", "deviations"])
    (found,) = summaries._summary_kernel(50)(iter([batch.slice(i, 10_000) for i in range(0, len(x), 10_000)]))
    assert found.num_rows == 50 and sum(found.column("weight").to_pylist()) == len(x)
    assert len(steps) <= 2


def test_stream_summary_costs_what_the_records_cost(spark, sf001):
    feed = read_connections(spark, sf001)
    landing, state = new_run_dir(spark, "landing"), new_run_dir(spark, "summary-state")
    for part in range(3):
        feed.where(f"pmod(xxhash64(conn_id, received_at), 3) = {part}").coalesce(1).write.mode("append").parquet(landing)
    x, weight = summary_arrays(stream_summary(spark, landing, state))
    records = np.array(
        [r[1:] for r in feed.dropna(subset=TRAFFIC_COLS).dropDuplicates(["conn_id"]).select("conn_id", *TRAFFIC_COLS).collect()],
        dtype=float,
    )
    each = np.ones(len(records))
    assert len(x) <= 2 * CELLS and (weight > 0).all()
    assert weight.sum() == pytest.approx(len(records), rel=1e-6)
    start = np.array(list(load_centroid_set(spark, sf001, 7092).values()))
    for centres in (start, fit(records, each, start), fit(x, weight, start)):
        assert cost(x, weight, centres) == pytest.approx(cost(records, each, centres), rel=0.05)
    # everything is delivered again, after a stop
    feed.coalesce(1).write.mode("append").parquet(landing)
    _, again = summary_arrays(stream_summary(spark, landing, state))
    assert again.sum() == pytest.approx(len(records), rel=1e-6)


def test_planes_of_odd_groups(spark):
    rows = [("one", [v]) for v in (3.0, 1.0, 2.0)] + [("same", [0.1, 0.7, 0.3])] * 5 + [("alone", [4.0, 5.0])]
    rows += [("falling", [float(v), -float(v)]) for v in range(4)]
    points = spark.createDataFrame(rows, "kind string, features array<double>").repartition(3)
    found = {}
    for r in place_on_planes(points, "kind").collect():
        found.setdefault(r["kind"], []).append((round(r["x"], 9), round(r["y"], 9), r["shown"]))
    assert sorted(found["one"]) == [(-1.0, 0.0, 1.0), (0.0, 0.0, 1.0), (1.0, 0.0, 1.0)]
    assert found["same"] == [(0.0, 0.0, None)] * 5
    assert found["alone"] == [(0.0, 0.0, None)]
    # the axis runs along (1, -1): of two equal coordinates the first is positive
    assert [x for x, _, _ in sorted(found["falling"])] == pytest.approx([v * 2**0.5 for v in (-1.5, -0.5, 0.5, 1.5)])
    assert place_on_planes(points.where("false"), "kind").collect() == []
