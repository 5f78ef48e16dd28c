"""Fits that stop at exact equality, against sums of fractions."""

import random
from fractions import Fraction

import numpy as np
import pytest

from centrik.functions.exact_sums import digit_sums, exact_means, exact_total
from centrik.operators import kmeans as km
from centrik.plans import site_fits
from centrik.plans.repairs import repaired_points


def exact_mean(rows):
    return [float(sum(Fraction(x[j]) for x in rows) / len(rows)) for j in range(len(rows[0]))]


def test_digit_sums_are_exact():
    rnd = random.Random(2)
    values = np.array([rnd.choice([1, -1]) * rnd.random() * 10 ** rnd.randint(-20, 20) for _ in range(3000)] + [0.0, -0.0, 5e-324, 1e308, -1e308, 0.1])
    keys = np.arange(len(values)) % 7
    found, places, parts = digit_sums(keys, values)
    for key in range(7):
        summed = exact_total((p, d) for k, p, d in zip(found, places, parts) if k == key)
        assert summed == sum(Fraction(float(v)) for v in values[keys == key])


def test_means_of_mixed_lengths(spark):
    rows = [(1, [0.1, 0.2]), (1, [0.7, 0.2]), (2, [1e16]), (2, [1.0]), (2, [-1e16]), (3, [0.0])]
    found = exact_means(spark.createDataFrame(rows, "kind long, features array<double>"), "kind").collect()
    assert {r["key"]: (r["size"], r["centroid"]) for r in found} == {1: (2, exact_mean([[0.1, 0.2], [0.7, 0.2]])), 2: (3, [1 / 3]), 3: (1, [0.0])}


@pytest.fixture(scope="module")
def measurements(spark):
    rnd = random.Random(4)
    rows = [(i, [round(rnd.gauss(5 + i % 3, 0.8), 1) for _ in range(3)]) for i in range(3000)]
    return spark.createDataFrame(rows, "id long, features array<double>")


def test_exact_fit_ignores_partitions(measurements):
    seeds = {0: [4.0, 5.0, 5.0], 1: [6.0, 5.0, 7.0], 2: [7.0, 7.0, 7.0]}
    fits = [km.fit_kmeans(measurements.repartition(n), seeds, None, tol=0.0) for n in (1, 3, 7)]
    assert fits[0].converged and fits[0].last.assigning == fits[0].last.updated
    assert fits[0].rounds == fits[1].rounds == fits[2].rounds


def test_distances_of_wide_points(spark):
    rng = np.random.default_rng(1)
    x, centres = rng.normal(size=(20, 300)), rng.normal(size=(30, 300))
    points = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "id long, features array<double>")
    found = km.distance_matrix(points, {3 * c: v.tolist() for c, v in enumerate(centres)}).collect()
    assert len(found) == 600
    for r in found:
        assert r["distance"] == pytest.approx(np.linalg.norm(x[r["id"]] - centres[r["cluster"] // 3]))


def plain_site_fits(rows):
    by_species, by_site = {}, {}
    for r in rows:
        name = (r["species"] or "").strip().lower()
        if name:
            by_species.setdefault(name, []).append(r["features"])
        by_site.setdefault(r["site"], []).append(r["features"])
    out = set()
    for site, points in by_site.items():
        centroids = {s: exact_mean(x) for s, x in by_species.items()}
        for n in range(1, 201):
            members = {}
            for x in points:
                near = min((round(sum((a - b) ** 2 for a, b in zip(x, c)), 9), s) for s, c in centroids.items())
                members.setdefault(near[1], []).append(x)
            new = {s: exact_mean(m) for s, m in members.items()}
            converged = all(new[s] == centroids[s] for s in new)
            centroids = new
            if converged:
                break
        out |= {(site, s, tuple(c), len(members[s]), n, converged) for s, c in centroids.items()}
    return out


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_site_fits_equal_plain_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = site_fits.site_species_centroids(spark, data_dir).collect()
    rows = {(r["site"], r["species"], tuple(r["centroid"]), r["size"], r["iterations"], r["converged"]) for r in found}
    assert rows == plain_site_fits(repaired_points(spark, data_dir).collect())


def test_site_fit_stops_at_the_last_round(spark):
    points = spark.createDataFrame([(None, [float(v)]) for v in (0, 1, 2, 10, 11, 30)], "site string, features array<double>")
    starts = spark.createDataFrame([("a", [0.0]), ("b", [1.0]), ("c", [-90.0])], "species string, centroid array<double>")
    found = site_fits.fit_sites(points, starts, 1, max_rounds=1).collect()
    assert sorted((r["species"], r["centroid"], r["iterations"], r["converged"]) for r in found) == [("a", [0.0], 1, False), ("b", [10.8], 1, False)]
