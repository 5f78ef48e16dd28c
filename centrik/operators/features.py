"""Feature preparation: packing columns into points, subsets, labels, ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assemble_features(
    df: DataFrame,
    cols: Sequence[str],
    id_col: str | None = None,
    label_col: str | None = None,
    drop_incomplete: bool = True,
) -> DataFrame:
    """Points: (id, features array<double>, label) from numeric columns.

    Values are widened to double before any arithmetic. Rows with a null in
    any feature column are dropped (they cannot be placed in space).
    """
    out = []
    if id_col is not None:
        out.append(F.col(id_col).cast("long").alias("id"))
    out.append(F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))
    if label_col is not None:
        out.append(F.col(label_col).cast("string").alias("label"))
    res = df
    if drop_incomplete:
        cond = None
        for c in cols:
            cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
        res = res.where(cond)
    return res.select(*out)


def array_column_points(
    df: DataFrame, array_col: str, id_col: str, label_col: str | None = None
) -> DataFrame:
    """Points from an array column (e.g. float embeddings), widened to double.

    Keeps rows whose array is non-null, has no null element and has the most
    common length, so every point has the same dimension.
    """
    arr = F.col(array_col)
    clean = df.where(arr.isNotNull() & F.forall(arr, lambda x: x.isNotNull()))
    common = (
        clean.groupBy(F.size(arr).alias("n"))
        .count()
        .orderBy(F.col("count").desc(), F.col("n"))
        .limit(1)
        .collect()
    )
    if not common:
        return clean.select(
            F.col(id_col).cast("long").alias("id"), arr.cast("array<double>").alias("features")
        ).limit(0)
    dim = int(common[0]["n"])
    cols = [F.col(id_col).cast("long").alias("id"), arr.cast("array<double>").alias("features")]
    if label_col is not None:
        cols.append(F.col(label_col).cast("string").alias("label"))
    return clean.where(F.size(arr) == dim).select(*cols)


def pair_or_null(a: str, b: str) -> Column:
    """[a, b] as doubles, or null when either value is null."""
    return F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.array(F.col(a).cast("double"), F.col(b).cast("double")))


def binarize(col: str, positive: str) -> Column:
    """1.0 where the column equals `positive` exactly, else 0.0; null stays null."""
    return (F.col(col) == F.lit(positive)).cast("float")


def with_unique_id(df: DataFrame, name: str = "row_uid") -> DataFrame:
    """Adds a unique, possibly gapped 64-bit id (partition index and offset).

    The value depends on partition layout, so write the result before joining
    on it; reading the written table gives stable pairs.
    """
    return df.withColumn(name, F.monotonically_increasing_id())
