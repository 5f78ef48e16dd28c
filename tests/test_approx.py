"""Approximate queries stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from centrik.plans import connections, specimens
from centrik.sources.connections import hour_window, read_connections


def test_hourly_distinct_connections_within_two_percent(spark, sf001):
    approx = {r["window_start"]: r["approx_connections"] for r in connections.approx_hourly_distinct_connections(spark, sf001).collect()}
    exact_rows = (
        read_connections(spark, sf001)
        .groupBy(hour_window().alias("w"))
        .agg(F.countDistinct("conn_id").alias("n"))
        .collect()
    )
    assert len(exact_rows) == len(approx)
    for r in exact_rows:
        assert abs(approx[r["w"]] - r["n"]) <= 0.02 * r["n"]


def test_distance_quantiles_are_member_distances_of_the_right_rank(spark, sf001):
    quant = {r["cluster"]: r for r in specimens.approx_distance_quantiles(spark, sf001).collect()}
    members = {}
    for r in specimens.assign_nearest_centroid(spark, sf001).select("cluster", "distance").collect():
        members.setdefault(r["cluster"], []).append(r["distance"])
    for c, dists in members.items():
        dists.sort()
        size = len(dists)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            value = quant[c][name]
            ranks = [i + 1 for i, d in enumerate(dists) if d == value]
            target = math.ceil(q * size)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * size + 1e-9
