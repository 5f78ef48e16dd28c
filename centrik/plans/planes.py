"""Picture data for point sets of any dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrik.io import write_parquet
from centrik.operators.principal import place_on_planes
from centrik.plans.point_sets import classified_lines
from centrik.session import new_run_dir


def point_set_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid point's place on the plane that shows most of its data set's
    spread, and the share of the variance that the plane keeps."""
    valid = classified_lines(spark, data_dir).where(~F.col("skipped") & F.col("reason").isNull())
    # written once: the planes and the places both read the parsed points
    points = spark.read.parquet(
        write_parquet(valid.select("line_id", "dataset", "features"), new_run_dir(spark, "plane-points"))
    )
    return place_on_planes(points, "dataset").select("line_id", "dataset", "x", "y", "shown")
