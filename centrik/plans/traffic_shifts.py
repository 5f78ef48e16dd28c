"""Hours at which a service's traffic changed its level."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrik.plans.connections import deduped
from centrik.sources.connections import hour_window, read_connections

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need no package

TIE = 1e-9
HOUR = 3600


def level_runs(counts: np.ndarray) -> list[tuple[int, int]]:
    """Cuts counts per hour into runs of one level each, as (first, end).

    A run of L hours with S records costs 2 ln(H) - S ln(S / L): the better a
    constant rate explains it the less, plus a charge for every run. The cheapest
    cut of every rest is worked out from the last hour to the first. Of equally
    cheap ones that with the fewest runs wins, then that which cuts first.
    """
    hours = len(counts)
    sums = np.append(0, np.cumsum(counts))
    least, runs, following = np.zeros(hours + 1), np.zeros(hours + 1, dtype=int), np.zeros(hours, dtype=int)
    for start in range(hours - 1, -1, -1):
        records, length = sums[start + 1 :] - sums[start], np.arange(1, hours - start + 1)
        cost = 2 * np.log(hours) - records * np.log(np.maximum(records, 1) / length) * (records > 0) + least[start + 1 :]
        least[start] = cost.min()
        tied = np.flatnonzero(cost <= least[start] + TIE)
        end = start + 1 + tied[np.argmin(runs[start + 1 + tied])]
        following[start], runs[start] = end, runs[end] + 1
    out, at = [], 0
    while at < hours:
        out.append((at, int(following[at])))
        at = out[-1][1]
    return out


def traffic_shifts(hourly: DataFrame, first: int, hours: int) -> DataFrame:
    """Runs of steady traffic per service, of counts (service, hour, n) with hours
    numbered since 1970. A service's counts fit in one row: one per hour."""

    def cut(every: pa.Array) -> pa.Array:
        out = []
        for row in every.to_pylist():
            counts = np.zeros(hours, dtype=np.int64)
            for one in row:
                counts[one["hour"] - first] = one["n"]
            out.append([{"start": a, "end": b, "records": int(counts[a:b].sum())} for a, b in level_runs(counts)])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("records", pa.int64())])))

    lists = hourly.groupBy("service").agg(F.collect_list(F.struct("hour", "n")).alias("counts"))
    found = lists.withColumn("runs", F.arrow_udf(cut, "array<struct<start: long, end: long, records: long>>")("counts"))
    runs = found.select("service", F.posexplode("runs").alias("place", "one")).select("service", (F.col("place") + 1).alias("run"), "one.*")
    rate = F.col("records") / (F.col("end") - F.col("start"))
    before = F.lag("rate").over(Window.partitionBy("service").orderBy("run"))
    return runs.withColumn("rate", rate).select(
        "service",
        "run",
        F.timestamp_seconds((F.col("start") + first) * HOUR).alias("start"),
        F.timestamp_seconds((F.col("end") + first) * HOUR).alias("end"),
        "records",
        "rate",
        F.when(before > 0, F.col("rate") / before).alias("change"),
    )


def service_traffic_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every service's runs of steady traffic over the hours that the table covers."""
    hour = F.floor(F.unix_seconds(hour_window()) / HOUR)
    first, last = read_connections(spark, data_dir).agg(F.min(hour), F.max(hour)).collect()[0]
    records = deduped(spark, data_dir, ["captured_at", "x3"])
    hourly = records.groupBy(F.col("x3").alias("service"), hour.alias("hour")).agg(F.count("*").alias("n"))
    return traffic_shifts(hourly, first or 0, last - first + 1 if first is not None else 0)
