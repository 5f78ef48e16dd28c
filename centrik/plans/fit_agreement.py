"""How far fits from different supplied centroid sets find the same clusters."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrik.functions.assignment import best_pairs
from centrik.functions.distance import nearest
from centrik.io import write_parquet
from centrik.operators import kmeans as km
from centrik.plans.supplied_sets import source_points, source_rows, supplied_seeds, usable_features
from centrik.session import new_run_dir

AGREEMENT = (
    "set_a bigint, set_b bigint, source_table string, points bigint, clusters_a int, clusters_b int,"
    " matched bigint, agreement double, adjusted_rand double"
)


def cross_counts(rows: DataFrame, clusters: dict[int, object]) -> dict[tuple[int, int], dict[tuple[int, int], int]]:
    """For every two fits, how many rows lie in each pair of their clusters.

    `clusters` has each fit's cluster of a row as a column, null if the row is no
    point of the fit. All pairs are counted in one pass, and only the counts, one
    per pair of clusters, come back.
    """
    placed = rows.select(*[c.alias(f"c{n}") for n, c in clusters.items()])
    pairs = F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"c{a}").alias("in_a"), F.col(f"c{b}").alias("in_b"))
        for a, b in combinations(sorted(clusters), 2)
    ])
    counted = placed.select(F.inline(pairs)).where("in_a is not null and in_b is not null").groupBy("a", "b", "in_a", "in_b").count()
    out: dict = {pair: {} for pair in combinations(sorted(clusters), 2)}
    for r in counted.collect():
        out[r["a"], r["b"]][r["in_a"], r["in_b"]] = r["count"]
    return out


def agreement(counts: dict[tuple[int, int], int]) -> tuple[tuple, list[tuple[int, int, int]]]:
    """points, clusters_a, clusters_b, matched, agreement and adjusted_rand of two
    fits, and which clusters are paired: (cluster of a, cluster of b, shared points)."""
    ids_a, ids_b = (sorted({pair[i] for pair in counts}) for i in range(2))
    table = np.zeros((len(ids_a), len(ids_b)), dtype=np.int64)
    for (a, b), n in counts.items():
        table[ids_a.index(a), ids_b.index(b)] = n
    pairs = [(ids_a[i], ids_b[j], int(table[i, j])) for i, j in best_pairs(table)] if counts else []
    points, matched = int(table.sum()), sum(n for _, _, n in pairs)

    def together(sizes) -> int:
        return sum(int(n) * (int(n) - 1) // 2 for n in sizes)

    both, in_a, in_b, every = together(table.reshape(-1)), together(table.sum(axis=1)), together(table.sum(axis=0)), together([points])
    expected = in_a * in_b / every if every else 0.0
    span = (in_a + in_b) / 2 - expected
    return (points, len(ids_a), len(ids_b), matched, matched / points if points else None, (both - expected) / span if every and span else None), pairs


def supplied_fit_agreement(spark: SparkSession, data_dir: str, max_iter: int = 20, pairs_dir: str | None = None) -> DataFrame:
    """Agreement of every two supplied-set fits on one table.

    The paired clusters are written to `pairs_dir` (a new folder if none is named).
    """
    cols_of, seeds = supplied_seeds(spark, data_dir)
    by_table: dict[str, dict[int, dict]] = {}
    for (set_id, table), start in seeds.items():
        by_table.setdefault(table, {})[set_id] = start
    rows, paired = [], []
    for table, sets in sorted(by_table.items()):
        if len(sets) < 2:
            continue
        clusters = {}
        for set_id, start in sets.items():
            cols, dim = cols_of[set_id], km.centroid_dim(start)
            points = source_points(spark, data_dir, table, cols, dim)
            if points.isEmpty():
                clusters[set_id] = F.lit(None).cast("int")
                continue
            fit = km.fit_kmeans(points, start, max_iter)
            clusters[set_id] = nearest(usable_features(cols, dim), fit.centroids)["cluster"]
        every = sorted({c for set_id in sets for c in cols_of[set_id]})
        for (a, b), counts in cross_counts(source_rows(spark, data_dir, table, every), clusters).items():
            measured, pairs = agreement(counts)
            rows.append((a, b, table, *measured))
            paired += [(a, b, *p) for p in pairs]
    write_parquet(spark.createDataFrame(paired, "set_a bigint, set_b bigint, cluster_a int, cluster_b int, points bigint"), pairs_dir or new_run_dir(spark, "paired-clusters"))
    return spark.createDataFrame(rows, AGREEMENT)
