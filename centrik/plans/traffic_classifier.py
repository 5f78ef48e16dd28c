"""Telling normal traffic from the rest, trained on connection-record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrik.io import write_parquet
from centrik.operators.categories import category_index_table, with_category_indexes
from centrik.operators.models import fit_logistic
from centrik.plans.classifier import coefficients_frame
from centrik.plans.connections import CATEGORY_COLS, NORMAL_CLASS
from centrik.session import new_run_dir
from centrik.sources import connections as cx

NUMERIC_COLS = [f"x{i}" for i in range(1, 43) if i not in cx.STRING_FIELDS]
MODEL_COLS = [*NUMERIC_COLS, *[f"{c}_index" for c in CATEGORY_COLS]]


def classify_csv_traffic(spark: SparkSession, train_path: str, test_path: str, out_dir: str | None = None) -> DataFrame:
    """Trains on one set of headerless record files and tests on another.

    Protocol, service and flag enter as their frequency ranks in the training
    files. Only complete training records are learned from. Returns how many
    test records of each class got which prediction; a record with a missing
    number, or a category that training never saw, gets none. Coefficients and
    intercept are written under `out_dir`.
    """
    train, test = cx.read_connection_csv(spark, train_path), cx.read_connection_csv(spark, test_path)
    ranks = category_index_table(train, CATEGORY_COLS)
    complete = train.dropna().withColumn("y", (F.col("x42") == F.lit(NORMAL_CLASS)).cast("double"))
    model = fit_logistic(with_category_indexes(complete, CATEGORY_COLS, ranks), MODEL_COLS, "y")
    out = out_dir or new_run_dir(spark, "traffic-classifier")
    write_parquet(coefficients_frame(spark, model), f"{out}/coefficients")
    scored = model.score(with_category_indexes(test, CATEGORY_COLS, ranks), ["x42"])
    return scored.groupBy(F.col("x42").alias("class"), "prediction").agg(F.count(F.lit(1)).alias("n"))
