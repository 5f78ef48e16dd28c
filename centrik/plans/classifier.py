"""Logistic classification of flower-like rows and scoring of new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrik.io import write_parquet
from centrik.operators import kmeans as km
from centrik.operators.features import assemble_features
from centrik.operators.models import LogisticModel, fit_logistic
from centrik.session import new_run_dir, table_path
from centrik.sources.centroids import load_centroid_set

FEATURES = ["x1", "x2", "x3", "x4"]

TRAIN_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, T.FloatType()) for c in FEATURES]
    + [T.StructField("y", T.FloatType())]
)
SCORE_SCHEMA = T.StructType([T.StructField("row_id", T.LongType())] + [T.StructField(c, T.FloatType()) for c in FEATURES])


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(TRAIN_SCHEMA).parquet(table_path(data_dir, "train_rows"))


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SCORE_SCHEMA).parquet(table_path(data_dir, "score_rows"))


def trained_model(spark: SparkSession, data_dir: str) -> LogisticModel:
    """Elastic-net logistic regression (reg 0.01, mix 0.8, 100 iterations max)."""
    return fit_logistic(train_rows(spark, data_dir), FEATURES, "y")


def coefficients_frame(spark: SparkSession, model: LogisticModel) -> DataFrame:
    return spark.createDataFrame(model.rows(), "term string, weight double")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return coefficients_frame(spark, trained_model(spark, data_dir))


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw_score, probability and predicted class for every unlabelled row."""
    model = trained_model(spark, data_dir)
    return model.score(score_rows(spark, data_dir), ["row_id"])


def logistic_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, write the coefficients, then score every unlabelled row."""
    model = trained_model(spark, data_dir)
    write_parquet(coefficients_frame(spark, model), new_run_dir(spark, "logistic-coefficients"))
    return model.score(score_rows(spark, data_dir), ["row_id"]).select("row_id", "probability", "prediction")


def logistic_penalty_search(
    spark: SparkSession, data_dir: str, penalties=(0.001, 0.01, 0.1, 1.0), folds: int = 5
) -> DataFrame:
    """Cross-validated log loss and accuracy of every penalty, the best marked.

    A row belongs to fold `row_id mod folds` and is judged by the model fitted
    without that fold. All models are judged in one pass over the rows.
    """
    rows = train_rows(spark, data_dir).dropna(subset=[*FEATURES, "y"])
    rows = rows.withColumn("fold", F.pmod("row_id", F.lit(folds))).persist()
    try:
        measures = []
        for p, penalty in enumerate(penalties):
            raw = F.lit(None).cast("double")
            for fold in range(folds):
                model = fit_logistic(rows.where(F.col("fold") != fold), FEATURES, "y", reg=penalty)
                raw = F.when(F.col("fold") == fold, model.raw_score()).otherwise(raw)
            # the loss is ln(1 + e^-m), m being the score counted towards the row's own label
            margin = F.when(F.col("y") == 1, raw).otherwise(-raw)
            loss = F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
            measures += [
                F.avg(loss).alias(f"loss{p}"),
                F.avg(((raw > 0) == (F.col("y") == 1)).cast("double")).alias(f"accuracy{p}"),
            ]
        found = rows.agg(*measures).collect()[0]
    finally:
        rows.unpersist()
    results = [(float(penalty), found[f"loss{p}"], found[f"accuracy{p}"]) for p, penalty in enumerate(penalties)]
    best = min(results, key=lambda r: (r[1], -r[0]))
    return spark.createDataFrame(
        [(*r, r is best) for r in results], "penalty double, log_loss double, accuracy double, best boolean"
    )


def assign_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled rows with all four features, assigned to the nearest centroid of set 7079."""
    pts = assemble_features(score_rows(spark, data_dir), FEATURES, "row_id")
    assigned = km.assign(pts, load_centroid_set(spark, data_dir, 7079))
    return assigned.select(F.col("id").alias("row_id"), "cluster", "distance")


# Reference SQL (DuckDB): nearest centroid of set 7079 for complete score rows.
ASSIGN_SCORE_ROWS_SQL = """
WITH pts AS (
  SELECT row_id, [x1::DOUBLE, x2::DOUBLE, x3::DOUBLE, x4::DOUBLE] AS f FROM score_rows
  WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL AND x4 IS NOT NULL
),
c AS (SELECT cluster, centroid AS c FROM start_centroids WHERE set_id = 7079),
d AS (
  SELECT row_id, cluster,
         sqrt((f[1]-c[1])*(f[1]-c[1]) + (f[2]-c[2])*(f[2]-c[2])
              + (f[3]-c[3])*(f[3]-c[3]) + (f[4]-c[4])*(f[4]-c[4])) AS distance
  FROM pts, c
)
SELECT row_id, cluster, distance FROM d
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance, cluster) = 1
"""
