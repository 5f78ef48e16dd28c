"""centrik: k-means clustering and point-data preparation as Spark jobs."""

__version__ = "0.1.0"
