"""Saving and resuming a k-means fit round by round.

After every round the fit writes a small table (one row per cluster: the
centroids it assigned with and moved to, size, summed distance) into its own
folder under a state directory. A restarted job reads the latest complete
round and continues from there, so a fit interrupted at any point finishes
with the same rows as one that never stopped. Each round folder carries a
unique suffix and counts only once Spark has committed it (_SUCCESS), so a
half-written round from a crash is ignored rather than deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from centrik.operators.kmeans import KMeansFit, Round
from centrik.session import list_dirs, path_exists

STATE_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType(), False),
        T.StructField("cluster", T.IntegerType(), False),
        T.StructField("assigning", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("updated", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("size", T.LongType(), False),
        T.StructField("total", T.DoubleType(), False),
        T.StructField("moved", T.IntegerType(), False),
    ]
)


def save_round(spark: SparkSession, state_dir: str, fit: KMeansFit) -> str:
    """Write the fit's latest round; returns the folder written."""
    r = fit.last
    rows = [
        (r.iteration, c, list(r.assigning[c]), list(r.updated[c]), r.size[c], r.total[c], r.moved)
        for c in sorted(r.size)
    ]
    # clusters that vanished this round keep their assigning centroid on record
    rows += [
        (r.iteration, c, list(r.assigning[c]), None, 0, 0.0, r.moved)
        for c in sorted(r.assigning)
        if c not in r.size
    ]
    path = f"{state_dir}/round-{r.iteration:06d}-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def load_fit(spark: SparkSession, state_dir: str, seeds: dict[int, list[float]]) -> KMeansFit | None:
    """Rebuild a fit from its saved rounds, or None when nothing was saved."""
    complete = {}
    for name in list_dirs(spark, state_dir):
        if not name.startswith("round-"):
            continue
        if not path_exists(spark, f"{state_dir}/{name}/_SUCCESS"):
            continue
        complete.setdefault(int(name.split("-")[1]), f"{state_dir}/{name}")
    if not complete:
        return None
    fit = KMeansFit(seeds=seeds)
    for it in sorted(complete):
        if it != len(fit.rounds) + 1:
            break
        rows = spark.read.schema(STATE_SCHEMA).parquet(complete[it]).collect()
        present = [x for x in rows if x["updated"] is not None]
        fit.rounds.append(
            Round(
                iteration=it,
                assigning={int(x["cluster"]): list(x["assigning"]) for x in rows},
                updated={int(x["cluster"]): list(x["updated"]) for x in present},
                size={int(x["cluster"]): int(x["size"]) for x in present},
                total={int(x["cluster"]): float(x["total"]) for x in present},
                moved=int(rows[0]["moved"]),
            )
        )
    fit.converged = bool(fit.rounds) and fit.last.moved == 0
    return fit
