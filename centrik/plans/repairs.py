"""Unit repair: rows recorded in other units than their table's, put right.

Rules look at single values only, so each repair is one projection over the
table; the counts of repaired rows come from one small aggregate.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrik.functions.distance import nearest
from centrik.io import write_parquet
from centrik.operators import kmeans as km
from centrik.plans import fit_reference
from centrik.plans.specimens import MEASUREMENTS
from centrik.session import new_run_dir
from centrik.sources.centroids import is_finite, load_centroid_set
from centrik.sources.tables import read_table

# No specimen measures more than this many centimetres; larger values are millimetres.
LARGEST_CM = 12.0
# Taller players are recorded in centimetres, heavier ones in pounds.
TALLEST_M = 3.0
HEAVIEST_KG = 155.0
KG_PER_POUND = 0.45359237


def above(col: str, limit: float) -> Column:
    """True for a finite value above `limit`, false for any other, null included."""
    return is_finite(F.col(col)) & (F.col(col) > F.lit(limit))


def repair_specimens(specimens: DataFrame) -> DataFrame:
    """All columns, rows in millimetres divided by 10, plus `repaired`."""
    flagged = specimens.withColumn("repaired", reduce(or_, [above(c, LARGEST_CM) for c in MEASUREMENTS]))
    return flagged.withColumns(
        {c: F.when(F.col("repaired"), F.col(c) / F.lit(10.0)).otherwise(F.col(c)) for c in MEASUREMENTS}
    )


def repaired_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens with four finite measurements, in centimetres: specimen_id, site,
    species and features."""
    fixed = repair_specimens(read_table(spark, data_dir, "specimens"))
    complete = reduce(and_, [is_finite(F.col(c)) for c in MEASUREMENTS])
    return fixed.where(complete).select("specimen_id", "site", "species", F.array(*[F.col(c).cast("double") for c in MEASUREMENTS]).alias("features"))


def specimen_unit_repair(spark: SparkSession, data_dir: str, set_id: int = 7001, max_iter: int = 20) -> DataFrame:
    """Specimens in centimetres, the repaired rows of each site, and the cluster
    of every complete row after a fit on the repaired measurements.

    The counts by site are also written to a table of their own.
    """
    fixed = repair_specimens(read_table(spark, data_dir, "specimens"))
    counts = fixed.groupBy(F.col("site").alias("_site")).agg(F.sum(F.col("repaired").cast("long")).alias("site_repaired"))
    by_site = spark.read.parquet(
        write_parquet(counts.withColumnRenamed("_site", "site"), new_run_dir(spark, "repaired-by-site"))
    ).withColumnRenamed("site", "_site")
    complete = reduce(and_, [is_finite(F.col(c)) for c in MEASUREMENTS])
    features = F.when(complete, F.array(*[F.col(c).cast("double") for c in MEASUREMENTS]))
    placed = fixed.withColumn("features", features)
    fit = km.fit_kmeans(placed.where(F.col("features").isNotNull()), load_centroid_set(spark, data_dir, set_id), max_iter)
    clustered = placed.withColumn("cluster", nearest(F.col("features"), fit.last.assigning)["cluster"])
    return clustered.join(by_site, F.col("site").eqNullSafe(F.col("_site")), "left").select(
        "specimen_id", "site", *MEASUREMENTS, "repaired", "site_repaired", "cluster"
    )


def player_unit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players in metres and kilograms, with how many rows each rule changed."""
    flagged = read_table(spark, data_dir, "players").select(
        "player_id",
        "height_m",
        "weight_kg",
        above("height_m", TALLEST_M).alias("height_converted"),
        above("weight_kg", HEAVIEST_KG).alias("weight_converted"),
    )
    changed = flagged.agg(
        F.count_if("height_converted").alias("heights"), F.count_if("weight_converted").alias("weights")
    ).collect()[0]
    return flagged.select(
        "player_id",
        F.when(F.col("height_converted"), F.col("height_m") / F.lit(100.0)).otherwise(F.col("height_m")).alias("height_m"),
        F.when(F.col("weight_converted"), F.col("weight_kg") * F.lit(KG_PER_POUND))
        .otherwise(F.col("weight_kg"))
        .alias("weight_kg"),
        "height_converted",
        "weight_converted",
        F.lit(changed["heights"]).cast("long").alias("heights_converted"),
        F.lit(changed["weights"]).cast("long").alias("weights_converted"),
    )


# --- reference SQL (DuckDB, tables as views under their names) ----------------------

PLAYER_UNIT_REPAIR_SQL = """
WITH flagged AS (
  SELECT *, coalesce(isfinite(height_m) AND height_m > 3, false) AS height_converted,
         coalesce(isfinite(weight_kg) AND weight_kg > 155, false) AS weight_converted
  FROM players
)
SELECT player_id,
       CASE WHEN height_converted THEN height_m / 100 ELSE height_m END AS height_m,
       CASE WHEN weight_converted THEN weight_kg * 0.45359237 ELSE weight_kg END AS weight_kg,
       height_converted, weight_converted,
       count(*) FILTER (WHERE height_converted) OVER () AS heights_converted,
       count(*) FILTER (WHERE weight_converted) OVER () AS weights_converted
FROM flagged
"""

_REPAIRED_POINTS = """flagged AS (
  SELECT *, coalesce(isfinite(sepal_length) AND sepal_length > 12, false)
         OR coalesce(isfinite(sepal_width) AND sepal_width > 12, false)
         OR coalesce(isfinite(petal_length) AND petal_length > 12, false)
         OR coalesce(isfinite(petal_width) AND petal_width > 12, false) AS repaired
  FROM specimens
),
fixed AS (
  SELECT specimen_id, site, repaired,
         sepal_length / CASE WHEN repaired THEN 10 ELSE 1 END AS sepal_length,
         sepal_width / CASE WHEN repaired THEN 10 ELSE 1 END AS sepal_width,
         petal_length / CASE WHEN repaired THEN 10 ELSE 1 END AS petal_length,
         petal_width / CASE WHEN repaired THEN 10 ELSE 1 END AS petal_width
  FROM flagged
),
pts AS (
  SELECT specimen_id AS id, [sepal_length, sepal_width, petal_length, petal_width] AS f, NULL AS label FROM fixed
  WHERE isfinite(sepal_length) AND isfinite(sepal_width) AND isfinite(petal_length) AND isfinite(petal_width)
)"""

SPECIMEN_UNIT_REPAIR_SQL = (
    fit_reference.fit_ctes(_REPAIRED_POINTS, fit_reference.centroid_set_sql(7001), 4, 20)
    + ", assigned AS ("
    + " UNION ALL ".join(f"SELECT {n} AS iteration, id, cluster FROM a{n}" for n in range(1, 21))
    + """)
SELECT x.specimen_id, x.site, x.sepal_length, x.sepal_width, x.petal_length, x.petal_width, x.repaired,
       count(*) FILTER (WHERE x.repaired) OVER (PARTITION BY x.site) AS site_repaired, l.cluster
FROM fixed x
LEFT JOIN (SELECT a.id, a.cluster FROM assigned a, stop WHERE a.iteration = stop.iteration) l ON l.id = x.specimen_id
"""
)
