"""Names the species of flowers in files without labels, by known specimens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrik.io import write_parquet
from centrik.operators.neighbours import nearest_points
from centrik.plans.repairs import repaired_points
from centrik.plans.site_fits import species_name
from centrik.session import new_run_dir
from centrik.sources.point_files import drop_empty_lines, parse_lines
from centrik.sources.tables import read_table

UNLABELLED = "flowers_bin_"  # how the names of files without labels begin
NEIGHBOURS = 25


def classify_by_neighbours(flowers: DataFrame, known: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(id, label, neighbours, share) for every row of `flowers` (id, features).

    The label is the most frequent one among the k nearest rows of `known`
    (features, label), all rows as far away as the k-th included; ties go to the
    first label. Equal flowers are looked up once and equal known rows are
    searched as one. Without known rows, neighbours is 0 and the rest null.
    """
    spark = flowers.sparkSession
    path = new_run_dir(spark, "neighbour-labels")
    counts = known.groupBy("features", "label").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    points = counts.groupBy("features").agg(F.min("id").alias("id"), F.sum("n").alias("weight"), F.collect_list(F.struct("label", "n")).alias("labels"))
    points = spark.read.parquet(write_parquet(points, f"{path}/known"))
    asked = spark.read.parquet(write_parquet(flowers.groupBy("features").agg(F.min("id").alias("id")), f"{path}/asked"))
    near = nearest_points(points, asked, k).select("query_id", F.col("point_id").alias("id"))
    votes = near.join(points.select("id", F.inline("labels")), "id").groupBy("query_id", "label").agg(F.sum("n").alias("n"))
    most = votes.groupBy("query_id").agg(F.min(F.struct((-F.col("n")).alias("minus"), "label")).alias("best"), F.sum("n").alias("neighbours"))
    named = asked.join(most, F.col("id") == F.col("query_id"), "left").select(
        "features", F.col("best.label").alias("label"), F.coalesce("neighbours", F.lit(0)).alias("neighbours"), (-F.col("best.minus") / F.col("neighbours")).alias("share")
    )
    return flowers.select("id", "features").join(named, "features").drop("features")


def flower_file_species(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """The species of every flower in the files without labels.

    Other lines that are not empty are written to `rejects_dir` (a new folder if
    none is named) with the reason that they are no flower.
    """
    lines = drop_empty_lines(read_table(spark, data_dir, "point_lines")).where(F.substring_index("file_name", "/", -1).startswith(UNLABELLED))
    # The parser takes the last field for a label, so every line gets an empty one.
    parsed = parse_lines(lines.withColumn("with_label", F.concat("line", F.lit(","))), "with_label")
    reason = F.coalesce("parse_reason", F.when(F.col("n_features") != 4, F.lit("ragged")))
    parsed = spark.read.parquet(write_parquet(parsed.withColumn("reason", reason), new_run_dir(spark, "flower-lines")))
    write_parquet(parsed.where("reason is not null").select("line_id", "file_name", "line_no", "line", "reason"), rejects_dir or new_run_dir(spark, "flower-rejects"))
    known = repaired_points(spark, data_dir).select(F.col("specimen_id").alias("id"), "features", species_name(F.col("species")).alias("label"))
    flowers = parsed.where("reason is null").select(F.col("line_id").alias("id"), "features")
    found = classify_by_neighbours(flowers, known.where("label is not null"))
    return found.select(F.col("id").alias("line_id"), F.col("label").alias("species"), "neighbours", "share")
