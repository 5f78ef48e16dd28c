"""The k-means rules on small tables built here, checked against hand values
and a brute-force NumPy version of the same rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from centrik.operators import kmeans as km

# Six rows of the public Iris data set (two per species).
IRIS6 = [
    (0, [5.4, 3.7, 1.5, 0.2], "Iris-setosa"),
    (1, [4.8, 3.4, 1.6, 0.2], "Iris-setosa"),
    (2, [5.6, 2.5, 3.9, 1.1], "Iris-versicolor"),
    (3, [5.9, 3.2, 4.8, 1.8], "Iris-versicolor"),
    (4, [7.2, 3.2, 6.0, 1.8], "Iris-virginica"),
    (5, [6.2, 2.8, 4.8, 1.8], "Iris-virginica"),
]


def points(spark, rows):
    return spark.createDataFrame(rows, "id long, features array<double>, label string")


def line(spark, values):
    return points(spark, [(i, [float(v)], "x") for i, v in enumerate(values)])


def seeds_from(rows, ids):
    by_id = {r[0]: r[1] for r in rows}
    return {c: by_id[i] for c, i in enumerate(ids)}


def test_golden_six_rows(spark):
    pts = points(spark, IRIS6)
    fit = km.fit_kmeans(pts, seeds_from(IRIS6, [0, 3, 4]), max_iter=10)
    assert fit.iterations == 2 and fit.converged
    assert [round(r.score, 6) for r in fit.rounds] == [0.962827, 0.971112]
    cents = fit.centroids
    assert np.allclose(cents[0], [5.1, 3.55, 1.55, 0.2])
    assert np.allclose(cents[1], [5.9, 2.833333, 4.5, 1.566667], atol=1e-6)
    assert np.allclose(cents[2], [7.2, 3.2, 6.0, 1.8])
    sizes = {c: fit.last.size[c] for c in fit.last.size}
    assert sizes == {0: 2, 1: 3, 2: 1}


def test_cap_of_one_keeps_first_score_but_moves_centroids(spark):
    fit = km.fit_kmeans(points(spark, IRIS6), seeds_from(IRIS6, [0, 3, 4]), max_iter=1)
    assert fit.iterations == 1 and not fit.converged
    assert round(fit.score, 6) == 0.962827
    assert np.allclose(fit.centroids[1], [5.9, 2.833333, 4.5, 1.566667], atol=1e-6)


def test_score_is_sum_of_mean_distances(spark):
    pts = line(spark, [0, 2, 10, 13, 16])
    assigned = km.assign(pts, {0: [1.0], 1: [13.0]})
    assert km.intra_cluster_score(assigned).collect()[0]["score"] == pytest.approx(3.0)


def test_already_converged_counts_one_round(spark):
    fit = km.fit_kmeans(line(spark, [0, 2]), {0: [1.0]}, max_iter=10)
    assert fit.iterations == 1 and fit.converged and fit.score == pytest.approx(1.0)


def test_empty_cluster_vanishes(spark):
    fit = km.fit_kmeans(line(spark, [0, 1, 10, 11]), {0: [0.0], 1: [100.0], 2: [10.0]}, max_iter=10)
    assert sorted(fit.centroids) == [0, 2]
    assert fit.centroids[0] == [0.5] and fit.centroids[2] == [10.5]
    assert fit.iterations == 2 and fit.score == pytest.approx(1.0)


def test_tie_goes_to_lowest_cluster(spark):
    row = km.assign(line(spark, [1]), {5: [0.0], 3: [2.0]}).collect()[0]
    assert row["cluster"] == 3 and row["distance"] == 1.0


def brute_force(x, seeds, max_iter, tol=1e-12):
    """The same rules in plain NumPy, one point at a time."""
    cents = {c: np.array(v, dtype=float) for c, v in seeds.items()}
    history = []
    for it in range(1, max_iter + 1):
        ids = sorted(cents)
        members = {c: [] for c in ids}
        for p in x:
            best = min(ids, key=lambda c: (float(np.sqrt(((p - cents[c]) ** 2).sum())), c))
            members[best].append((p, float(np.sqrt(((p - cents[best]) ** 2).sum()))))
        live = {c: m for c, m in members.items() if m}
        score = sum(sum(d for _, d in m) / len(m) for m in live.values())
        new = {c: np.mean([p for p, _ in m], axis=0) for c, m in live.items()}
        moved = sum(
            1 for c in new if np.any(np.abs(new[c] - cents[c]) > tol * np.maximum(1.0, np.abs(cents[c])))
        )
        history.append((it, score, len(live), moved))
        cents = new
        if moved == 0:
            break
    return history, cents


def test_fit_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(m, 0.7, size=(40, 3)) for m in (0.0, 3.0, 6.0)])
    rows = [(i, [float(v) for v in p], "x") for i, p in enumerate(x)]
    seeds = {0: rows[0][1], 4: rows[1][1], 9: rows[2][1], 11: [50.0, 50.0, 50.0]}
    fit = km.fit_kmeans(points(spark, rows), seeds, max_iter=15)
    history, cents = brute_force(x, seeds, 15)
    assert [(i, c, m) for i, _, c, m in history] == [(i, c, m) for i, _, c, m in fit.history_rows()]
    assert np.allclose([s for _, s, _, _ in history], [s for _, s, _, _ in fit.history_rows()], rtol=1e-12)
    for c, v in cents.items():
        assert np.allclose(v, fit.centroids[c], rtol=1e-12)


def test_shared_scan_runs_equal_single_fits(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(0, 1, size=(150, 4))
    rows = [(i, [float(v) for v in p], "x") for i, p in enumerate(x)]
    pts = points(spark, rows)
    starts = {r: {c: rows[r * 5 + c][1] for c in range(5)} for r in range(4)}
    together = km.fit_many(pts, starts, max_iter=8)
    for r, s in starts.items():
        alone = km.fit_kmeans(pts, s, max_iter=8)
        assert together[r].iterations == alone.iterations
        assert together[r].score == pytest.approx(alone.score, rel=1e-12)


def test_distance_matrix_and_updates(spark):
    pts = points(spark, IRIS6)
    cents = seeds_from(IRIS6, [0, 3, 4])
    matrix = km.distance_matrix(pts, cents).collect()
    assert len(matrix) == 18 and all(r["distance"] >= 0 for r in matrix)
    zeros = {(r["id"], r["cluster"]) for r in matrix if r["distance"] == 0}
    assert zeros == {(0, 0), (3, 1), (4, 2)}
    means = {r["cluster"]: r for r in km.update_means(km.assign(pts, cents), 4).collect()}
    assert means[0]["size"] == 2 and np.allclose(means[0]["centroid"], [5.1, 3.55, 1.55, 0.2])
    shift = km.centroid_shift(km.centroids_frame(spark, cents), km.update_means(km.assign(pts, cents), 4)).collect()
    assert {r["cluster"]: r["moved"] for r in shift} == {0: True, 1: True, 2: False}
    assert not shift[0]["converged"]


def test_assignment_plan_has_no_exchange(spark):
    plan = km.assign(points(spark, IRIS6), seeds_from(IRIS6, [0, 3, 4]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_rejects_bad_arguments(spark):
    with pytest.raises(ValueError):
        km.fit_kmeans(points(spark, IRIS6), seeds_from(IRIS6, [0]), max_iter=0)
    with pytest.raises(ValueError):
        km.fit_kmeans(points(spark, IRIS6), {0: [1.0, 2.0], 1: [1.0]}, max_iter=3)


def test_label_share_sums(spark):
    from centrik.operators.profiles import cluster_label_share

    assigned = km.assign(points(spark, IRIS6), {0: [5.1, 3.55, 1.55, 0.2], 1: [5.9, 2.833333, 4.5, 1.566667], 2: [7.2, 3.2, 6.0, 1.8]})
    rows = cluster_label_share(assigned).where(F.col("cluster") == 1).collect()
    shares = {r["label"]: r["pct"] for r in rows}
    assert shares["Iris-versicolor"] == pytest.approx(200 / 3) and shares["Iris-virginica"] == pytest.approx(100 / 3)


def test_many_features_and_unequal_lengths(spark):
    """300 features and 30 centroids take the path of small sets; a point of
    another length is an error and not a wrong distance."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=(50, 300))
    pts = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "id long, features array<double>")
    cents = {c: x[c].tolist() for c in range(30)}
    want = np.linalg.norm(x[:, None] - x[None, :30], axis=2)
    for r in km.assign(pts, cents).collect():
        assert r["cluster"] == want[r["id"]].argmin()
        assert abs(r["distance"] - want[r["id"]].min()) < 1e-9
    uneven = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0]), (2, [3.0, 4.0, 5.0])], "id long, features array<double>")
    for job in (lambda: km.assign(uneven, {0: [0.0, 0.0]}).collect(), lambda: km.fit_kmeans(uneven, {0: [0.0, 0.0]}, max_iter=2)):
        with pytest.raises(Exception, match="features each"):
            job()
