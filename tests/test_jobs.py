"""Generators, models, the merged connection table and resumable fits."""

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from centrik.operators import generate as gen
from centrik.operators import kmeans as km
from centrik.operators.fit_state import load_fit
from centrik.operators.models import fit_logistic, fit_ml_kmeans
from centrik.plans import classifier, connections, specimens
from centrik.plans.specimens import resume_fit
from centrik.session import new_run_dir
from centrik.sources.connections import read_connections

SPEC_SCHEMA = "spec_id long, name string, n_points long, n_clusters int, dim int, std double, noise_ratio double, seed long"


def specs(spark, rows):
    return spark.createDataFrame(rows, SPEC_SCHEMA)


def test_zero_spread_points_sit_on_their_centre(spark):
    s = specs(spark, [(1, "flat", 300, 4, 3, 0.0, 0.0, 9)])
    rows = gen.gaussian_points(s).collect()
    assert len(rows) == 300
    assert all(r["features"] == r["centre"] for r in rows)
    assert all(abs(v * 10 - round(v * 10)) < 1e-9 for r in rows for v in r["features"])


def test_noisy_set_sizes_and_labels(spark):
    s = specs(spark, [(3, "noisy", 9, 3, 2, 10.0, 2.0, 5)])
    rows = gen.noisy_points(s).collect()
    assert len(rows) == 27
    assert sum(1 for r in rows if r["label"] == "3") == 18
    assert sorted(r["point_index"] for r in rows) == list(range(27))
    for r in rows:
        if r["label"] == "3":
            assert len(set(r["features"])) == 2


def test_normals_are_standard(spark):
    s = specs(spark, [(5, "n", 20000, 1, 2, 1.0, 0.0, 17)])
    z = np.array([v for r in gen.normal_vectors(s).collect() for v in r["z"]])
    assert abs(z.mean()) < 5 / math.sqrt(len(z))
    assert abs(z.var() - 1) < 0.05
    assert abs((np.abs(z) > 1.96).mean() - 0.05) < 0.005


def test_generation_ignores_partitioning(spark):
    s = specs(spark, [(7, "p", 5000, 3, 2, 2.0, 0.0, 21)])
    a = sorted((r["point_index"], tuple(r["features"])) for r in gen.gaussian_points(s, partitions=1).collect())
    b = sorted((r["point_index"], tuple(r["features"])) for r in gen.gaussian_points(s, partitions=9).collect())
    assert a == b


def test_grid_centres_are_distinct_grid_values(spark):
    s = specs(spark, [(9, "wide", 10, 5, 1000, 1.0, 0.0, 3), (11, "bad", 10, 0, 2, 1.0, 0.0, 3)])
    valid = gen.valid_specs(s)
    rows = gen.grid_centres(valid).collect()
    assert len(rows) == 5
    for r in rows:
        assert sorted(r["centre"]) == [g / 10 for g in range(1000)]
    assert {r["reason"] for r in gen.rejected_specs(s).collect()} == {"no_clusters"}


def test_logistic_scores_are_the_sigmoid(spark, sf001):
    model = classifier.trained_model(spark, sf001)
    scored = model.score(classifier.score_rows(spark, sf001), ["row_id", "x1", "x2", "x3", "x4"]).collect()
    for r in scored:
        if r["x1"] is None or r["x2"] is None or r["x3"] is None or r["x4"] is None:
            assert r["probability"] is None and r["prediction"] is None
            continue
        raw = sum(w * r[c] for c, w in zip(model.terms, model.weights)) + model.intercept
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-raw)), rel=1e-9)
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)


def test_ml_kmeans_points_go_to_nearest_centre(spark, sf001):
    pts = specimens.specimen_points(spark, sf001)
    model = fit_ml_kmeans(pts, 3, seed=4)
    rows = model.assign(pts).collect()
    cents = {c: np.array(v) for c, v in model.centres.items()}
    for r in rows[:300]:
        d = {c: np.linalg.norm(np.array(r["features"]) - v) for c, v in cents.items()}
        best = min(d, key=lambda c: (d[c], c))
        assert r["cluster"] == best


def test_feed_merge_counts_every_file_once(spark, sf001):
    conns = read_connections(spark, sf001)
    landing, table = new_run_dir(spark, "test-landing"), new_run_dir(spark, "test-merge")
    conns.where(F.col("conn_id") % 2 == 0).write.parquet(landing)
    first = connections.merge_feed(spark, table, landing)
    assert connections.merge_feed(spark, table, landing) == first
    # a stop before the commit leaves a folder that no later merge reads or meets
    conns.limit(5).write.parquet(f"{table}/versions/000000002-stopped/rows")
    conns.where(F.col("conn_id") % 2 == 1).write.mode("append").parquet(landing)
    final = connections.merge_feed(spark, table, landing)
    merged = spark.read.parquet(f"{final}/rows")
    assert merged.count() == conns.select("conn_id").distinct().count()
    assert merged.agg(F.sum("deliveries")).collect()[0][0] == conns.count()


def test_resume_gives_the_uninterrupted_fit(spark, sf001):
    pts = specimens.specimen_points(spark, sf001)
    seeds = {0: [7.1, 3.0, 1.3, 1.1], 1: [7.4, 2.3, 2.0, 0.3], 2: [5.6, 3.3, 2.6, 0.3], 3: [5.0, 3.4, 1.5, 0.2]}
    whole = km.fit_kmeans(pts, seeds, 20)
    state = tempfile.mkdtemp(prefix="centrik-state-")
    partial = resume_fit(spark, pts, seeds, state, 20, stop_after=2)
    assert partial.iterations == 2
    assert load_fit(spark, state, seeds).iterations == 2
    resumed = resume_fit(spark, pts, seeds, state, 20)
    assert resumed.summary_rows() == whole.summary_rows()
    assert resumed.history_rows() == whole.history_rows()


def test_balanced_clusters_have_equal_sizes(spark):
    s = specs(spark, [(13, "b", 103, 4, 2, 1.0, 2.0, 31)])
    rows = gen.balanced_points(s).collect()
    labels = [r["label"] for r in rows]
    assert len(rows) == 100 + 206
    assert all(labels.count(str(c)) == 25 for c in range(4)) and labels.count("4") == 206
    assert sorted(r["point_index"] for r in rows) == list(range(306))
