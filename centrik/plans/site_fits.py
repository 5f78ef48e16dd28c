"""Fits for every collecting site, all from the same species means.

Sites differ in size by orders of magnitude and there can be many of them, so a
round handles all sites in one pass: the state of the fits is a table with a row
for each site and remaining centroid, and every point meets its site's rows only.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrik.functions.exact_sums import exact_means
from centrik.io import write_parquet
from centrik.plans.repairs import repaired_points
from centrik.session import new_run_dir

MAX_ROUNDS = 200
WHITE = " \t\n\v\f\r"


def species_name(name: Column) -> Column:
    """The name in lower case without surrounding white space; null if nothing is left."""
    return F.nullif(F.lower(F.trim(name, F.lit(WHITE))), F.lit(""))


def rounded_square(a: Column, b: Column, dim: int) -> Column:
    """Squared distance of two arrays, rounded so that equal distances compare equal."""
    return F.round(reduce(add, [(a[j] - b[j]) * (a[j] - b[j]) for j in range(dim)]), 9)


def fit_sites(points: DataFrame, starts: DataFrame, dim: int, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """k-means for each site until no centroid changes at all.

    `points` has site and features, `starts` the species and centroid that every
    site starts from. Points go to the nearest centroid (ties: the first species).
    One row per site and centroid left: site, species, centroid, size (of the last
    round), iterations and converged. Rounds are written one after another, so a
    lost executor costs at most the round it worked on.
    """
    spark = points.sparkSession
    path = new_run_dir(spark, "site-fits")
    write_parquet(points.select("site", "features"), f"{path}/points")
    points = spark.read.parquet(f"{path}/points")
    start = F.array(*[F.struct(F.lit(r["species"]).alias("species"), F.array(*[F.lit(x) for x in r["centroid"]]).alias("centroid")) for r in starts.collect()])
    first = points.select("site").distinct().select("site", F.inline(start))
    write_parquet(first.withColumn("slot", F.monotonically_increasing_id()), f"{path}/starts")
    live = spark.read.parquet(f"{path}/starts")
    finished = []
    for n in range(1, max_rounds + 1):
        sites = live.groupBy(F.col("site").alias("of_site")).agg(F.collect_list(F.struct("species", "slot", "centroid")).alias("centroids"))
        near = F.array_min(F.transform("centroids", lambda c: F.struct(rounded_square(F.col("features"), c["centroid"], dim).alias("d"), c["species"], c["slot"].alias("slot"))))
        placed = points.join(sites, F.col("site").eqNullSafe(F.col("of_site"))).select(near["slot"].alias("slot"), "features")
        means = exact_means(placed, "slot").select(F.col("key").alias("slot"), "size", F.col("centroid").alias("mean"))
        moved = live.join(means, "slot").withColumn("moved", F.col("mean") != F.col("centroid"))
        still = moved.groupBy(F.col("site").alias("of_site")).agg((~F.bool_or("moved")).alias("converged"))
        done = moved.join(still, F.col("site").eqNullSafe(F.col("of_site"))).select(
            "site", "species", "slot", F.col("mean").alias("centroid"), "size", F.lit(n).alias("iterations"), "converged"
        )
        state = spark.read.parquet(write_parquet(done, f"{path}/round-{n}"))
        live = state.where("not converged").select("site", "species", "slot", "centroid")
        finished.append(state if n == max_rounds else state.where("converged"))
        if live.isEmpty():
            break
    return reduce(DataFrame.union, finished).drop("slot")


def site_species_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's specimens clustered from the species means of the whole table."""
    points = repaired_points(spark, data_dir).withColumn("species", species_name(F.col("species")))
    known = points.where("species is not null")
    names = spark.read.parquet(
        write_parquet(known.select("species").distinct().select("species", F.monotonically_increasing_id().alias("number")), new_run_dir(spark, "species"))
    )
    means = exact_means(known.join(names, "species"), "number")
    return fit_sites(points, means.join(names, F.col("key") == F.col("number")).select("species", "centroid"), 4)
