"""Supplied starting-centroid sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centrik.io import write_parquet
from centrik.session import new_run_dir
from centrik.sources.centroids import rejected_centroid_sets, valid_centroid_sets
from centrik.sources.tables import read_table


def load_supplied_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroids of every valid set; rejected set ids are written with their reasons."""
    sets = read_table(spark, data_dir, "start_centroids")
    write_parquet(rejected_centroid_sets(sets), new_run_dir(spark, "rejected-centroid-sets"))
    return valid_centroid_sets(sets)


# Reference SQL (DuckDB): centroids of the sets that pass every check.
LOAD_SUPPLIED_CENTROIDS_SQL = """
WITH checks AS (
  SELECT set_id,
         min(len(centroid)) AS lo, max(len(centroid)) AS hi,
         count(*) AS n, count(DISTINCT cluster) AS ids,
         bool_and(len(list_filter(centroid, lambda x: x IS NULL OR NOT isfinite(x))) = 0) AS finite,
         bool_and(feature_cols = ['embedding'] OR len(centroid) = len(feature_cols)) AS cols_ok
  FROM start_centroids GROUP BY set_id
)
SELECT s.set_id, s.source_table, s.cluster, s.centroid
FROM start_centroids s JOIN checks k USING (set_id)
WHERE k.lo >= 1 AND k.lo = k.hi AND k.n = k.ids AND k.finite AND k.cols_ok
"""
