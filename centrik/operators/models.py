"""Spark ML models: library k-means and elastic-net logistic regression.

Vectors exist only at the ML boundary (`array_to_vector`). Fitted parameters
come back as a handful of numbers, and scoring is done with plain column
expressions on those numbers, so scoring tolerates null features (they give
null outputs) and stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrik.functions.distance import nearest


@dataclass
class MLKMeans:
    centres: dict[int, list[float]]
    iterations: int
    training_cost: float

    def assign(self, points: DataFrame) -> DataFrame:
        """Points with cluster (nearest centre, ties to the lower index), distance and centre."""
        a = nearest(F.col("features"), self.centres)
        centre_arr = F.array(*[F.array(*[F.lit(float(x)) for x in self.centres[c]]) for c in sorted(self.centres)])
        return (
            points.withColumn("_a", a)
            .withColumn("cluster", F.col("_a.cluster"))
            .withColumn("distance", F.col("_a.distance"))
            .withColumn("centre", F.element_at(centre_arr, F.col("cluster") + 1))
            .drop("_a")
        )


def fit_ml_kmeans(points: DataFrame, k: int = 3, seed: int = 1, max_iter: int = 20, tol: float = 1e-4) -> MLKMeans:
    """Spark's own k-means: parallel k-means++ initialisation (k-means||)."""
    data = points.select(array_to_vector("features").alias("v"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="v", initMode="k-means||").fit(data)
    centres = {i: [float(x) for x in c] for i, c in enumerate(model.clusterCenters())}
    summary = model.summary
    return MLKMeans(centres, int(summary.numIter), float(summary.trainingCost))


@dataclass
class LogisticModel:
    terms: list[str]
    weights: list[float]
    intercept: float

    def rows(self) -> list[tuple[str, float]]:
        return list(zip(self.terms, self.weights)) + [("intercept", self.intercept)]

    def raw_score(self, cols: Sequence[str] | None = None) -> Column:
        cols = list(cols or self.terms)
        return reduce(add, [F.col(c).cast("double") * F.lit(w) for c, w in zip(cols, self.weights)]) + F.lit(
            self.intercept
        )

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """raw_score, probability of class 1 and prediction (threshold 0.5).

        Any null feature makes the three outputs null.
        """
        raw = self.raw_score()
        prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("raw_score")))
        return (
            df.select(*keep, raw.alias("raw_score"))
            .withColumn("probability", prob)
            .withColumn("prediction", F.when(F.col("probability").isNotNull(), (F.col("probability") > 0.5).cast("double")))
        )


def fit_logistic(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    max_iter: int = 100,
    reg: float = 0.01,
    elastic_net: float = 0.8,
) -> LogisticModel:
    """Elastic-net logistic regression on standardised features.

    Trains on rows with every feature and the label present; coefficients are
    reported on the original feature scale. The intercept is not penalised.
    """
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*feature_cols, label_col]])
    train = df.where(cond).select(
        array_to_vector(F.array(*[F.col(c).cast("double") for c in feature_cols])).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    lr = LogisticRegression(
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=elastic_net,
        standardization=True,
        fitIntercept=True,
        tol=1e-10,
        family="binomial",
    )
    model = lr.fit(train)
    return LogisticModel(list(feature_cols), [float(w) for w in model.coefficients], float(model.intercept))
