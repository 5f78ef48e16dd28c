"""Clustering the shared embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrik.operators import kmeans as km
from centrik.operators.features import array_column_points
from centrik.sources.tables import read_table


def embedding_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of the most common length, widened to double; vec_id is the id."""
    return array_column_points(read_table(spark, data_dir, "embeddings"), "embedding", "vec_id")


def lowest_id_seeds(points: DataFrame, k: int) -> dict[int, list[float]]:
    """The k points with the lowest ids as centroids 0..k-1 (a distributed top-k)."""
    rows = points.orderBy("id").limit(k).collect()
    return {i: [float(x) for x in r["features"]] for i, r in enumerate(rows)}


def embedding_cluster_stats(spark: SparkSession, data_dir: str, k: int = 10, max_iter: int = 3) -> DataFrame:
    """Ten clusters seeded from the ten lowest ids; size and tightness of the last round."""
    pts = embedding_points(spark, data_dir)
    fit = km.fit_kmeans(pts, lowest_id_seeds(pts, k), max_iter)
    last = fit.last
    rows = [(c, last.size[c], last.total[c], last.mean_distance(c)) for c in sorted(last.size)]
    return spark.createDataFrame(rows, "cluster int, size bigint, total_distance double, mean_distance double")


def _round_sql(n: int) -> str:
    """Round n: assign with centroids c{n-1}, then move them to member means as c{n}."""
    return f"""
a{n} AS (
  SELECT p.vec_id, p.f, c.cluster, list_distance(p.f, c.c) AS d
  FROM pts p, c{n - 1} c
  QUALIFY row_number() OVER (PARTITION BY p.vec_id ORDER BY d, c.cluster) = 1
),
c{n} AS (
  SELECT cluster, list(m ORDER BY i) AS c FROM (
    SELECT cluster, i, sum(f[i]) / count(*) AS m
    FROM a{n}, range(1, (SELECT n FROM common) + 1) t(i)
    GROUP BY cluster, i
  ) GROUP BY cluster
)"""


# Reference SQL (DuckDB): three unrolled rounds from the ten lowest-id vectors,
# then size and tightness of each cluster in the last round. (A fit that
# converges earlier repeats the same assignment in the remaining rounds.)
EMBEDDING_CLUSTER_STATS_SQL = f"""
WITH raw AS (
  SELECT vec_id, embedding::DOUBLE[] AS f FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
),
common AS (SELECT len(f) AS n FROM raw GROUP BY len(f) ORDER BY count(*) DESC, len(f) LIMIT 1),
pts AS (SELECT vec_id, f FROM raw WHERE len(f) = (SELECT n FROM common)),
c0 AS (
  SELECT (row_number() OVER (ORDER BY vec_id) - 1)::INTEGER AS cluster, f AS c
  FROM pts ORDER BY vec_id LIMIT 10
),
{_round_sql(1)},
{_round_sql(2)},
{_round_sql(3)}
SELECT cluster, count(*) AS size, sum(d) AS total_distance, sum(d) / count(*) AS mean_distance
FROM a3 GROUP BY cluster
"""
