"""Traffic levels and fit agreement, against trying all cuts and pairings."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from centrik.functions.assignment import best_pairs
from centrik.plans import fit_agreement, traffic_shifts


def all_cuts(counts):
    hours, found = len(counts), []
    for ends in itertools.product([0, 1], repeat=hours - 1):
        cuts = [0, *[i + 1 for i, cut in enumerate(ends) if cut], hours]
        cost = 0
        for a, b in zip(cuts, cuts[1:]):
            records = sum(counts[a:b])
            cost += 2 * math.log(hours) - (records * math.log(records / (b - a)) if records else 0)
        found.append((cost, len(cuts), cuts))
    least = min(found)[0]
    cuts = min((n, cuts) for cost, n, cuts in found if cost <= least + 1e-9)[1]
    return list(zip(cuts, cuts[1:]))


def test_runs_equal_the_best_of_all_cuts():
    rnd = random.Random(3)
    for _ in range(200):
        counts = [rnd.choice([0, 0, 1, 5, 5, 30]) for _ in range(rnd.randint(1, 9))]
        assert traffic_shifts.level_runs(np.array(counts)) == all_cuts(counts), counts


def test_planted_changes_are_found(spark):
    levels = [4] * 50 + [40] * 20 + [4] * 40 + [0] * 10
    rows = [("web", 1000 + h, n) for h, n in enumerate(levels) if n] + [(None, 1005, 1)]
    found = traffic_shifts.traffic_shifts(spark.createDataFrame(rows, "service string, hour long, n long"), 1000, 120).where("service = 'web'").orderBy("run").collect()
    assert [(r["records"], r["rate"], r["change"]) for r in found] == [(200, 4.0, None), (800, 40.0, 10.0), (160, 4.0, 0.1), (0, 0.0, 0.0)]
    assert [(r["end"] - r["start"]).total_seconds() / 3600 for r in found] == [50, 20, 40, 10]


def test_runs_cover_all_hours_and_records(spark, sf001):
    found = traffic_shifts.service_traffic_shifts(spark, sf001)
    connections = spark.read.parquet(f"{sf001}/connections.parquet")
    hours = connections.agg(F.floor(F.max(F.unix_seconds("captured_at")) / 3600) - F.floor(F.min(F.unix_seconds("captured_at")) / 3600) + 1).collect()[0][0]
    by_service = found.groupBy("service").agg(F.sum((F.unix_seconds("end") - F.unix_seconds("start")) / 3600).alias("hours")).collect()
    assert {r["hours"] for r in by_service} == {hours}
    assert found.agg(F.sum("records")).collect()[0][0] == connections.select("conn_id").distinct().count()


def test_best_pairs_equal_all_pairings():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a, b = map(int, rng.integers(1, 6, 2))
        gain = rng.integers(0, 9, (a, b))
        pairs = best_pairs(gain)
        small, large = (gain, b) if a <= b else (gain.T, a)
        most = max(sum(small[i, j] for i, j in enumerate(p)) for p in itertools.permutations(range(large), min(a, b)))
        assert len(pairs) == min(a, b) and sum(gain[i, j] for i, j in pairs) == most


def test_renumbered_clusters_agree(spark):
    rows = spark.range(60).select((F.col("id") % 3).cast("int").alias("a"), F.when(F.col("id") < 57, (F.col("id") + 1) % 3 + 5).cast("int").alias("b"))
    [(pair, counts)] = fit_agreement.cross_counts(rows, {1: F.col("a"), 2: F.col("b")}).items()
    measured, pairs = fit_agreement.agreement(counts)
    assert pair == (1, 2) and measured == (57, 3, 3, 57, 1.0, 1.0)
    assert pairs == [(0, 6, 19), (1, 7, 19), (2, 5, 19)]
    assert fit_agreement.agreement({})[0] == (0, 0, 0, 0, None, None)
    assert fit_agreement.agreement({(0, 0): 9})[0] == (9, 1, 1, 9, 1.0, None)


def test_supplied_fits_agree_within_bounds(spark, sf001):
    for r in fit_agreement.supplied_fit_agreement(spark, sf001).collect():
        assert r["set_a"] < r["set_b"]
        assert 1 / max(r["clusters_a"], r["clusters_b"]) <= r["agreement"] <= 1
        assert r["adjusted_rand"] == pytest.approx(r["adjusted_rand"]) and r["adjusted_rand"] <= 1
