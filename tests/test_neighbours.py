"""Neighbour joins and the jobs on them, against all pairs."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from centrik.operators.components import connected_components
from centrik.plans import density, flower_files
from centrik.plans.repairs import repaired_points


def squares(a, b):
    return np.round(((np.array(a)[:, None, :] - np.array(b)[None, :, :]) ** 2).sum(axis=2), 9)


def test_components_of_chains_and_lone_ids(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 90), (95, 100), (7, 7), (200, 200)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 90: 90, 95: 90, 100: 90, 200: 200}


def plain_density(rows, reach, least, share):
    ids = np.array([r[0] for r in rows])
    distance = squares([r[1] for r in rows], [r[1] for r in rows])
    close = distance < reach * reach
    core = (close.sum(axis=1) >= least) & (close.sum(axis=1) >= len(ids) * share)
    cluster, n = np.full(len(ids), -1), 0
    for i in np.argsort(ids):
        if core[i] and cluster[i] < 0:
            todo, cluster[i] = [i], n
            while todo:
                new = np.flatnonzero(close[todo.pop()] & core & (cluster < 0))
                cluster[new] = n
                todo += new.tolist()
            n += 1
    final = cluster.copy()
    for i in np.flatnonzero(~core):
        near = [(distance[i, j], cluster[j]) for j in np.flatnonzero(close[i] & core)]
        final[i] = min(near)[1] if near else -1
    sizes = Counter(final.tolist())
    return {(int(i), None if c < 0 else int(c), bool(k), None if c < 0 else sizes[int(c)]) for i, c, k in zip(ids, final, core)}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_specimen_density_clusters(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = [(r["specimen_id"], r["features"]) for r in repaired_points(spark, data_dir).collect()]
    found = {tuple(r) for r in density.specimen_density_clusters(spark, data_dir).collect()}
    assert found == plain_density(rows, 0.605, 5, 1 / 500)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_flower_file_species(spark, request, which):
    data_dir = request.getfixturevalue(which)
    known = [(r["features"], (r["species"] or "").strip().lower()) for r in repaired_points(spark, data_dir).collect()]
    known = [(x, name) for x, name in known if name]
    number = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    expected = set()
    for r in spark.read.parquet(f"{data_dir}/point_lines.parquet").collect():
        fields = [f.strip(" \t\r\n") for f in (r["line"] or "").split(",")]
        if r["file_name"].split("/")[-1].startswith("flowers_bin_") and len(fields) == 4 and all(re.fullmatch(number, f) for f in fields):
            distance = squares([[float(f) for f in fields]], [x for x, _ in known])[0]
            votes = Counter(known[i][1] for i in np.flatnonzero(distance <= np.sort(distance)[24]))
            name, n = min(votes.items(), key=lambda v: (-v[1], v[0]))
            expected.add((r["line_id"], name, sum(votes.values()), n / sum(votes.values())))
    assert {tuple(r) for r in flower_files.flower_file_species(spark, data_dir).collect()} == expected


def test_flowers_without_known_specimens(spark):
    flowers = spark.createDataFrame([(1, [1.0]), (2, [1.0])], "id long, features array<double>")
    none = spark.createDataFrame([], "id long, features array<double>, label string")
    assert sorted(map(tuple, flower_files.classify_by_neighbours(flowers, none).collect())) == [(1, None, 0, None), (2, None, 0, None)]
