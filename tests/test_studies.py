"""Tolerance study, random sweep, silhouettes, supplied sets and penalty search."""

import math

import numpy as np
import pytest

from centrik.operators import kmeans as km
from centrik.operators.silhouette import mean_silhouette
from centrik.plans import classifier, specimens, supplied_sets
from centrik.sources.centroids import load_centroid_set


def test_tolerance_rows_equal_fits_with_that_tolerance(spark, sf001):
    rows = specimens.kmeans_fit_tolerance(spark, sf001, (0.001, 0.05)).collect()
    points, seeds = specimens.specimen_points(spark, sf001), load_centroid_set(spark, sf001, 7014)
    for tol in (0.001, 0.05):
        fit = km.fit_kmeans(points, seeds, 20, tol=tol)
        mine = [r for r in rows if r["tolerance"] == tol]
        assert [tuple(r)[1:8] for r in mine] == [
            pytest.approx(t) if isinstance(t, float) else t for t in fit.summary_rows()
        ]
        assert all(r["iterations_saved"] == r["exact_iterations"] - fit.iterations >= 0 for r in mine)


def test_random_sweep_rows_follow_from_their_seed_rows(spark, sf001):
    rows = specimens.cluster_count_sweep_random(spark, sf001).collect()
    assert [r["k"] for r in rows] == list(range(1, 11))
    points = {r["id"]: r["features"] for r in specimens.specimen_points(spark, sf001).collect()}
    third = rows[2]
    assert len(set(third["seed_ids"])) == 3
    fit = km.fit_kmeans(
        specimens.specimen_points(spark, sf001), {i: points[s] for i, s in enumerate(third["seed_ids"])}, 20
    )
    assert (fit.iterations, fit.last.clusters) == (third["iterations"], third["clusters"])
    assert fit.score == pytest.approx(third["score"])
    x, c = np.array(list(points.values())), np.array([fit.centroids[i] for i in sorted(fit.centroids)])
    assert ((x[:, None] - c[None]) ** 2).sum(axis=2).min(axis=1).sum() == pytest.approx(third["sse"])


def brute_silhouette(x, cluster):
    sq = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    values = []
    for i, own in enumerate(cluster):
        mates = [j for j, c in enumerate(cluster) if c == own and j != i]
        others = [sq[i, [j for j, c in enumerate(cluster) if c == o]].mean() for o in set(cluster) - {own}]
        a, b = (sq[i, mates].mean() if mates else 0.0), min(others)
        values.append((b - a) / max(a, b) if mates and max(a, b) > 0 else 0.0)
    return float(np.mean(values))


def test_silhouette_matches_pairwise_definition(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(40, 3)) * 5, 2)
    cluster = [int(c) for c in rng.integers(0, 3, size=39)] + [7]
    rows = [(c, [float(v) for v in p]) for c, p in zip(cluster, x)]
    frame = spark.createDataFrame(rows, "cluster int, features array<double>")
    assert mean_silhouette(frame, 3) == pytest.approx(brute_silhouette(x, cluster))
    assert mean_silhouette(frame.where("cluster = 1"), 3) is None


def test_every_supplied_set_is_fitted_on_its_table(spark, sf001):
    rows = {r["set_id"]: r for r in supplied_sets.supplied_set_comparison(spark, sf001).collect()}
    assert {r["source_table"] for r in rows.values()} == {"specimens", "players", "score_rows", "connections", "embeddings"}
    alone = km.fit_kmeans(specimens.specimen_points(spark, sf001), load_centroid_set(spark, sf001, 7014), 20)
    assert rows[7014]["score"] == pytest.approx(alone.score)
    assert rows[7014]["points"] == sum(alone.last.size.values())
    assert all(-1 <= r["silhouette"] <= 1 for r in rows.values() if r["silhouette"] is not None)


def test_penalty_search_judges_rows_by_models_that_never_saw_them(spark, sf001):
    row = classifier.logistic_penalty_search(spark, sf001, penalties=(0.01,), folds=2).collect()[0]
    train = classifier.train_rows(spark, sf001).dropna()
    loss, right, n = 0.0, 0, 0
    for fold in (0, 1):
        model = classifier.fit_logistic(train.where(f"pmod(row_id, 2) <> {fold}"), classifier.FEATURES, "y")
        held_out = model.score(train.where(f"pmod(row_id, 2) = {fold}"), ["y"]).collect()
        loss -= sum(math.log(r["probability"] if r["y"] == 1 else 1 - r["probability"]) for r in held_out)
        right += sum((r["probability"] > 0.5) == (r["y"] == 1) for r in held_out)
        n += len(held_out)
    assert row["log_loss"] == pytest.approx(loss / n) and row["accuracy"] == pytest.approx(right / n)
    assert row["best"]
