"""Fitted models against independent fits in NumPy, and stored ids and snapshots."""

import numpy as np
import pytest

from centrik.operators.mixture import point_blocks
from centrik.plans import classifier, players, specimen_mixture, specimens
from centrik.plans.repairs import repaired_points
from centrik.sources.centroids import load_centroid_set


def test_logistic_weights_are_optimal(spark, sf001):
    """The same penalised loss minimised by accelerated proximal gradient steps."""
    rows = np.array([tuple(r) for r in classifier.train_rows(spark, sf001).dropna().select("x1", "x2", "x3", "x4", "y").collect()], dtype=float)
    x, y = rows[:, :4], rows[:, 4]
    scale = x.std(axis=0, ddof=1)
    z = np.column_stack([(x - x.mean(axis=0)) / scale, np.ones(len(x))])
    step = 4 / np.linalg.norm(z.T @ z / len(z), 2)
    w = ahead = np.zeros(5)
    for n in range(20_000):
        slope = z.T @ (1 / (1 + np.exp(-z @ ahead)) - y) / len(z) + 0.01 * 0.2 * np.append(ahead[:4], 0)
        new = ahead - step * 0.9 * slope
        new[:4] = np.sign(new[:4]) * np.maximum(np.abs(new[:4]) - step * 0.9 * 0.01 * 0.8, 0)
        ahead = new + n / (n + 3) * (new - w)
        w = new
    expected = np.append(w[:4] / scale, w[4] - (w[:4] / scale) @ x.mean(axis=0))
    found = {r["term"]: r["weight"] for r in classifier.logistic_coefficients(spark, sf001).collect()}
    assert [found[t] for t in ("x1", "x2", "x3", "x4", "intercept")] == pytest.approx(expected.tolist(), rel=1e-3, abs=1e-3)


def test_unique_ids_stay_once_written(spark, sf001):
    tagged = specimens.tag_unique_ids(spark, sf001)
    rows = tagged.collect()
    assert len({r["row_uid"] for r in rows}) == len(rows) == spark.read.parquet(f"{sf001}/specimens.parquet").count()
    assert set(tagged.repartition(3).collect()) == set(rows)


def test_snapshots_follow_every_round(spark, sf001):
    """Each round's points lie in the nearest of its centroids, which are the means
    of the round before."""
    rows = players.kmeans_iteration_snapshots(spark, sf001).collect()
    seeds = load_centroid_set(spark, sf001, 7053)
    rounds = max(r["iteration"] for r in rows)
    expected = {c: v for c, v in seeds.items()}
    for n in range(1, rounds + 1):
        centroids = {r["id"]: [r["x"], r["y"]] for r in rows if r["iteration"] == n and r["kind"] == "centroid"}
        points = [r for r in rows if r["iteration"] == n and r["kind"] == "point"]
        assert centroids.keys() == expected.keys() and all(centroids[c] == pytest.approx(expected[c]) for c in centroids)
        x = np.array([[r["x"], r["y"]] for r in points])
        ids = sorted(centroids)
        near = np.linalg.norm(x[:, None] - np.array([centroids[c] for c in ids]), axis=2).argmin(axis=1)
        assert [r["cluster"] for r in points] == [ids[i] for i in near]
        expected = {c: x[near == i].mean(axis=0).tolist() for i, c in enumerate(ids) if (near == i).any()}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_mixture_equals_plain_rounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    x = np.array([r["features"] for r in repaired_points(spark, data_dir).collect()])
    start = load_centroid_set(spark, data_dir, 7001)
    weight, mean = np.full(3, 1 / 3), np.array([start[c] for c in sorted(start)], dtype=float)
    covariance = np.repeat(np.cov(x.T, bias=True)[None], 3, axis=0)

    def density():
        return np.stack([
            w * np.exp(-np.einsum("ni,ij,nj->n", x - m, np.linalg.inv(c), x - m) / 2) / np.sqrt(np.linalg.det(2 * np.pi * c))
            for w, m, c in zip(weight, mean, covariance)
        ], axis=1)

    for _ in range(15):
        share = density()
        share /= share.sum(axis=1, keepdims=True)
        weight, mean = share.mean(axis=0), (share.T @ x) / share.sum(axis=0)[:, None]
        covariance = np.stack([(share[:, i, None] * (x - m)).T @ (x - m) / share[:, i].sum() + 0.001 * np.eye(4) for i, m in enumerate(mean)])
    rows = sorted(specimen_mixture.specimen_gaussian_mixture(spark, data_dir, rounds=15).collect())
    assert [r["cluster"] for r in rows] == sorted(start)
    assert np.allclose([r["weight"] for r in rows], weight) and np.allclose([r["mean"] for r in rows], mean)
    assert np.allclose([r["covariance"] for r in rows], covariance.reshape(3, 16))
    assert rows[0]["log_likelihood"] == pytest.approx(np.log(density().sum(axis=1)).mean())


def test_mixture_points_are_packed(spark):
    """Every round reads a few blocks of numbers, not a row for each point."""
    points = spark.range(0, 5000, 1, 2).selectExpr("array(double(id), -double(id)) AS features", "id + 1 AS weight")
    blocks = point_blocks(points).collect()
    assert len(blocks) == 2
    x = np.concatenate([np.frombuffer(r["features"]).reshape(-1, 2) for r in blocks])
    weight = np.concatenate([np.frombuffer(r["weight"]) for r in blocks])
    assert np.array_equal(x, np.outer(np.arange(5000), [1, -1])) and np.array_equal(weight, np.arange(5000) + 1)
