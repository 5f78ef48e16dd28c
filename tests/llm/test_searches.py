"""Text and vector search against brute force."""

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from centrik.llm import vector_search


def vectors(spark, x, more=()):
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    return spark.createDataFrame([*rows, *more], "vec_id long, embedding array<double>")


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(9)
    for lengths in (np.ones(2000), rng.uniform(0.5, 2, 2000)):
        x = rng.normal(size=(2000, 24))
        x = x / np.linalg.norm(x, axis=1)[:, None] * lengths[:, None]
        x[5] = x[6] = x[0]
        odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (9005, [1.0]), (9020, None)]
        rows = vector_search.nearest_vectors(vectors(spark, x, odd), F.col("vec_id") % 20 == 0).collect()
        found = {}
        for r in rows:
            found.setdefault(r["query_id"], {})[r["rank"]] = r
        assert sorted(found) == list(range(0, 2000, 20))
        hits = 0
        for q, ranks in found.items():
            scores = x @ x[q]
            best = [i for i in np.lexsort((np.arange(2000), -scores.round(12))) if i != q][:20]
            hits += len(set(best) & {r["vec_id"] for r in ranks.values()})
            assert sorted(ranks) == list(range(1, 21))
            assert all(abs(r["score"] - scores[r["vec_id"]]) < 1e-12 for r in ranks.values())
            assert all(ranks[k]["score"] >= ranks[k + 1]["score"] for k in range(1, 20))
        assert hits / (20 * len(found)) >= 0.9
    assert [found[0][k]["vec_id"] for k in (1, 2)] != [6, 5]


def test_few_or_no_vectors(spark):
    two = vectors(spark, np.eye(3)[:2])
    assert [tuple(r) for r in vector_search.nearest_vectors(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 0.0)]
    assert vector_search.nearest_vectors(two.where("false"), F.lit(True)).count() == 0


def test_every_query_gets_a_full_list(spark, monkeypatch):
    x = np.random.default_rng(4).normal(size=(15, 16))
    x /= np.linalg.norm(x, axis=1)[:, None]
    for few in (vector_search.FEW, 0):  # 0: all vectors are hashed
        monkeypatch.setattr(vector_search, "FEW", few)
        rows = vector_search.nearest_vectors(vectors(spark, x), F.lit(True)).collect()
        assert {(r["query_id"], r["vec_id"]) for r in rows} == {(a, b) for a in range(15) for b in range(15) if a != b}


def test_one_very_long_vector(spark):
    x = np.random.default_rng(6).normal(size=(3000, 24))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[7] *= 100
    found = {}
    for r in vector_search.nearest_vectors(vectors(spark, x), F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    best = {q: [i for i in np.argsort(-(x @ x[q])).tolist() if i != q][:20] for q in range(0, 3000, 20)}
    assert all(len(found[q]) == 20 for q in best)
    assert sum(len(found[q] & set(best[q])) for q in best) >= 0.95 * 20 * len(best)
