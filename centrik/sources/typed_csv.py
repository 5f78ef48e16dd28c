"""Headerless CSV with declared column types.

The schema is either a `StructType` (or DDL string) or lists of 1-based
column positions per type, naming the columns x1..xn, as the classic
positional record layouts are described.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TYPE_NAMES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
}


def positional_schema(positions: Mapping[str, Sequence[int]], prefix: str = "x") -> T.StructType:
    """A schema from {type name: [1-based positions]}; every position 1..n once."""
    by_pos: dict[int, T.DataType] = {}
    for type_name, cols in positions.items():
        for p in cols:
            if p in by_pos:
                raise ValueError(f"position {p} is given two types")
            by_pos[p] = TYPE_NAMES[type_name]
    n = max(by_pos) if by_pos else 0
    missing = [p for p in range(1, n + 1) if p not in by_pos]
    if missing:
        raise ValueError(f"positions without a type: {missing}")
    return T.StructType([T.StructField(f"{prefix}{p}", by_pos[p], True) for p in range(1, n + 1)])


def read_typed_csv(
    spark: SparkSession, path: str, schema: T.StructType | str | Mapping[str, Sequence[int]]
) -> DataFrame:
    """Reads headerless CSV with the declared types (never inferred)."""
    if isinstance(schema, Mapping):
        schema = positional_schema(schema)
    return spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST").csv(path)
