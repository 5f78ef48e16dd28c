"""Cluster profiles: sizes, contingency against a label, label shares.

Labels are compared exactly as stored; null is a label of its own. Shares are
computed from the contingency rows with a window over the cluster, which
only sees the (cluster, label) pairs, never the points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cluster_sizes(assigned: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """(cluster, size) per non-empty cluster."""
    return assigned.groupBy(F.col(cluster_col).alias("cluster")).agg(F.count(F.lit(1)).alias("size"))


def cluster_label_counts(assigned: DataFrame, label_col: str = "label", cluster_col: str = "cluster") -> DataFrame:
    """(cluster, label, n) for every pair that occurs."""
    return assigned.groupBy(F.col(cluster_col).alias("cluster"), F.col(label_col).alias("label")).agg(
        F.count(F.lit(1)).alias("n")
    )


def with_share(counts: DataFrame, group_col: str, size_name: str = "size") -> DataFrame:
    """Adds the group total and pct = n * 100 / total to contingency rows."""
    w = Window.partitionBy(group_col)
    return counts.withColumn(size_name, F.sum("n").over(w)).withColumn(
        "pct", F.col("n").cast("double") * F.lit(100.0) / F.col(size_name).cast("double")
    )


def cluster_label_share(assigned: DataFrame, label_col: str = "label", cluster_col: str = "cluster") -> DataFrame:
    """(cluster, label, size, n, pct): each label's percentage of its cluster."""
    counts = cluster_label_counts(assigned, label_col, cluster_col)
    return with_share(counts, "cluster").select("cluster", "label", "size", "n", "pct")
