"""Network connection records: the 42-field positional schema and the feed.

A record is `conn_id`, `captured_at`, `received_at`, then the positional
fields x1..x42: strings x2 (protocol), x3 (service), x4 (flag), x42 (class);
integers x1, x5..x24, x32, x33; rates x25..x31, x34..x41 in 0..1. The feed
re-delivers some records (same conn_id and values, sometimes a later
received_at), so "one record per connection" means the earliest delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrik.session import table_path
from centrik.sources.typed_csv import read_typed_csv

STRING_FIELDS = [2, 3, 4, 42]
INT_FIELDS = [1, *range(5, 25), 32, 33]
RATE_FIELDS = [*range(25, 32), *range(34, 42)]
FIELD_NAMES = [f"x{i}" for i in range(1, 43)]


def field_type(i: int) -> T.DataType:
    if i in STRING_FIELDS:
        return T.StringType()
    if i in INT_FIELDS:
        return T.IntegerType()
    return T.FloatType()


RECORD_SCHEMA = T.StructType(
    [T.StructField(f"x{i}", field_type(i), True) for i in range(1, 43)]
)

CONNECTION_SCHEMA = T.StructType(
    [
        T.StructField("conn_id", T.LongType(), False),
        T.StructField("captured_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        *RECORD_SCHEMA.fields,
    ]
)

# The protocols a record may name.
PROTOCOLS = ["tcp", "udp", "icmp"]


def read_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connections table read with the declared positional schema."""
    return spark.read.schema(CONNECTION_SCHEMA).parquet(table_path(data_dir, "connections"))


def read_connection_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless 42-field connection records (the classic text layout); empty
    text counts as missing."""
    records = read_typed_csv(spark, path, RECORD_SCHEMA)
    return records.withColumns({f"x{i}": F.nullif(F.col(f"x{i}"), F.lit("")) for i in STRING_FIELDS})


def hour_window(ts: str = "captured_at") -> Column:
    """The UTC hour a timestamp falls in, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / F.lit(3600)) * F.lit(3600))


def first_deliveries(conns: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per conn_id: its earliest delivery's values.

    Adds first_received_at and deliveries (input rows with that conn_id,
    exact copies included). Deliveries tied on received_at should be exact
    copies; if they differ anyway, the smallest row (nulls first) wins, so
    the result never depends on partitioning. Both aggregates merge
    partially on the map side, so a conn_id delivered very many times does
    not load one task.
    """
    keep = cols if cols is not None else ["captured_at", *FIELD_NAMES]
    return earliest_by_key(
        conns.withColumnRenamed("received_at", "first_received_at").withColumn("deliveries", F.lit(1).cast("long")),
        keep,
    )


def earliest_by_key(parts: DataFrame, cols: list[str]) -> DataFrame:
    """Merges (conn_id, first_received_at, deliveries, cols...) rows per conn_id."""
    rec = F.struct(F.col("first_received_at").alias("_t"), *[F.col(c) for c in cols])
    agg = parts.groupBy("conn_id").agg(F.min(rec).alias("_r"), F.sum("deliveries").alias("deliveries"))
    return agg.select(
        "conn_id",
        F.col("_r._t").alias("first_received_at"),
        "deliveries",
        *[F.col(f"_r.{c}").alias(c) for c in cols],
    )


def record_check_reason() -> Column:
    """The first rule a delivered record breaks, or null.

    missing_field, bad_protocol, negative_count, rate_out_of_range, bad_class.
    """
    missing = None
    for c in FIELD_NAMES:
        cond = F.col(c).isNull()
        missing = cond if missing is None else missing | cond
    negative = None
    for i in INT_FIELDS:
        cond = F.col(f"x{i}") < 0
        negative = cond if negative is None else negative | cond
    out_of_range = None
    for i in RATE_FIELDS:
        cond = (F.col(f"x{i}") < 0) | (F.col(f"x{i}") > 1)
        out_of_range = cond if out_of_range is None else out_of_range | cond
    return (
        F.when(missing, F.lit("missing_field"))
        .when(~F.col("x2").isin(*PROTOCOLS), F.lit("bad_protocol"))
        .when(negative, F.lit("negative_count"))
        .when(out_of_range, F.lit("rate_out_of_range"))
        .when(~F.col("x42").endswith("."), F.lit("bad_class"))
    )
