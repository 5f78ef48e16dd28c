"""Streaming intake of the connection feed.

The feed lands as Parquet files in a folder, in arrival (received_at)
order. Every job here reads that folder as a stream with a checkpointed file
source, so a restarted job resumes after the last committed micro-batch and
never reads a file twice.

Each micro-batch is reduced to small partial aggregates keyed by what the
result is grouped on (conn_id, or hour and service) and appended to an
exactly-once batch log; results are merged on read. The stream itself keeps
no unbounded state, records count however late they arrive, and
re-deliveries are never counted twice because every distinct count is taken
over conn_id at merge time. The exceptions are per-connection scoring, which
must write each connection exactly once as it arrives, and the running
centroids and the weighted summary, which must count it once: they compare a
micro-batch with the conn_ids that earlier ones have logged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrik.functions.distance import nearest
from centrik.operators.features import assemble_features
from centrik.operators.kmeans import round_aggregates
from centrik.operators.summaries import CELL_SCHEMA, cell_points, point_cells, summarise
from centrik.sources.connections import CONNECTION_SCHEMA, earliest_by_key, first_deliveries, hour_window
from centrik.streaming.batch_log import BatchLog

TRAFFIC_COLS = ["x23", "x24", "x32", "x33"]

# The columns that the jobs read from the feed.
TRAFFIC_FEED = ["conn_id", "received_at", *TRAFFIC_COLS]
CLUSTER_COUNT_FEED = ["conn_id", "captured_at", *TRAFFIC_COLS]
DEDUPE_FEED = ["conn_id", "received_at", "captured_at", "x3", "x42"]
SERVICE_FEED = ["conn_id", "captured_at", "x3"]
LATE_FEED = ["conn_id", "received_at", "captured_at"]


def feed_stream(spark: SparkSession, source_dir: str, files_per_batch: int, cols: list[str]) -> DataFrame:
    """The landing folder as a stream of connection records, oldest files first.

    Only `cols` are read: what a micro-batch's own plan leaves unused is read all the same.
    """
    return (
        spark.readStream.schema(CONNECTION_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .select(*cols)
    )


def run_batches(
    stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], until_done: bool = True
):
    """Runs `handle(batch, batch_id)` for every micro-batch.

    With `until_done` the query processes what has landed and stops
    (availableNow); otherwise it keeps running and the handle is returned.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if until_done:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return None
    return writer.start()


# --- deduplicated connections -----------------------------------------------------------

DEDUPE_COLS = ["captured_at", "x3", "x42"]
DEDUPE_SCHEMA = (
    "conn_id bigint, first_received_at timestamp, deliveries bigint, captured_at timestamp, x3 string, x42 string"
)


def stream_dedupe(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Each connection once: earliest delivery's values, first_received_at, deliveries."""
    log = BatchLog(spark, f"{state_dir}/log")

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(first_deliveries(batch, DEDUPE_COLS), batch_id)

    stream = feed_stream(spark, source_dir, files_per_batch, DEDUPE_FEED)
    run_batches(stream, f"{state_dir}/checkpoint", handle)
    return merge_first_deliveries(log.read(DEDUPE_SCHEMA), DEDUPE_COLS)


def merge_first_deliveries(parts: DataFrame, cols: list[str]) -> DataFrame:
    """Per conn_id: earliest delivery over all logged batches, deliveries summed."""
    merged = earliest_by_key(parts, cols)
    return merged.select("conn_id", cols[0], "first_received_at", "deliveries", *cols[1:])


# --- hourly counts --------------------------------------------------------------------------------

SERVICE_SCHEMA = "window_start timestamp, service string, conn_id bigint, deliveries bigint"


def stream_service_counts(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Per capture hour and service: distinct connections and all deliveries."""
    log = BatchLog(spark, f"{state_dir}/log")

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy(hour_window().alias("window_start"), F.col("x3").alias("service"), "conn_id").agg(
            F.count(F.lit(1)).alias("deliveries")
        )
        log.write(part, batch_id)

    stream = feed_stream(spark, source_dir, files_per_batch, SERVICE_FEED)
    run_batches(stream, f"{state_dir}/checkpoint", handle)
    return log.read(SERVICE_SCHEMA).groupBy("window_start", "service").agg(
        F.countDistinct("conn_id").alias("connections"), F.sum("deliveries").alias("deliveries")
    )


LATE_SCHEMA = "conn_id bigint, captured_at timestamp, first_received_at timestamp, deliveries bigint"


def stream_late_arrivals(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Per capture hour: connections, those first received over an hour late, and re-delivered ones."""
    log = BatchLog(spark, f"{state_dir}/log")

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(first_deliveries(batch, ["captured_at"]), batch_id)

    stream = feed_stream(spark, source_dir, files_per_batch, LATE_FEED)
    run_batches(stream, f"{state_dir}/checkpoint", handle)
    per_conn = merge_first_deliveries(log.read(LATE_SCHEMA), ["captured_at"])
    late = (F.unix_micros(F.col("first_received_at")) - F.unix_micros(F.col("captured_at"))) > F.lit(3_600_000_000)
    return per_conn.groupBy(hour_window().alias("window_start")).agg(
        F.count(F.lit(1)).alias("connections"),
        F.sum(late.cast("long")).alias("late"),
        F.sum((F.col("deliveries") > 1).cast("long")).alias("redelivered"),
    )


CLUSTER_COUNT_SCHEMA = "window_start timestamp, cluster int, conn_id bigint"


def stream_cluster_counts(
    spark: SparkSession, source_dir: str, state_dir: str, centroids: dict, files_per_batch: int = 1
) -> DataFrame:
    """Per capture hour and nearest fixed centroid: distinct connections."""
    log = BatchLog(spark, f"{state_dir}/log")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("x23").isNotNull() & F.col("x24").isNotNull() & F.col("x32").isNotNull() & F.col("x33").isNotNull())
        f = F.array(*[F.col(c).cast("double") for c in TRAFFIC_COLS])
        part = rows.select(
            hour_window().alias("window_start"), nearest(f, centroids)["cluster"].alias("cluster"), "conn_id"
        ).distinct()
        log.write(part, batch_id)

    stream = feed_stream(spark, source_dir, files_per_batch, CLUSTER_COUNT_FEED)
    run_batches(stream, f"{state_dir}/checkpoint", handle)
    return log.read(CLUSTER_COUNT_SCHEMA).groupBy("window_start", "cluster").agg(
        F.countDistinct("conn_id").alias("n")
    )


# --- connections that count once, when they first arrive ------------------------------------


def new_connections(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """The earliest delivery of each connection of a micro-batch that is not among
    the `earlier` conn_ids."""
    rest = [c for c in batch.columns if c not in ("conn_id", "received_at")]
    first = batch.groupBy("conn_id").agg(F.min(F.struct("received_at", *rest)).alias("_r")).select("conn_id", "_r.*")
    known = earlier.select(F.col("conn_id").alias("_known"))
    return first.join(known, F.col("conn_id").eqNullSafe(F.col("_known")), "left_anti")


NEW_SCHEMA = "conn_id long, received_at timestamp, x23 int, x24 int, x32 int, x33 int"


def log_new_connections(batch: DataFrame, batch_id: int, seen: BatchLog) -> DataFrame:
    """`new_connections` of a batch, logged under its id; a batch that runs again
    gets the ones that it logged before."""
    if not seen.committed(batch_id):
        seen.write(new_connections(batch, seen.read(NEW_SCHEMA)), batch_id)
    return seen.read(NEW_SCHEMA, only=batch_id)


SCORED_SCHEMA = "conn_id long, first_received_at timestamp, cluster int, distance double"


def stream_scoring(
    spark: SparkSession, source_dir: str, state_dir: str, centroids: dict, files_per_batch: int = 1
) -> DataFrame:
    """Nearest traffic cluster and distance per connection, appended once per conn_id."""
    log = BatchLog(spark, f"{state_dir}/log")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        new = new_connections(batch, log.read(SCORED_SCHEMA))
        a = nearest(F.array(*[F.col(c).cast("double") for c in TRAFFIC_COLS]), centroids)
        scored = new.select("conn_id", F.col("received_at").alias("first_received_at"), a["cluster"].alias("cluster"), a["distance"].alias("distance"))
        log.write(scored, batch_id)

    stream = feed_stream(spark, source_dir, files_per_batch, TRAFFIC_FEED)
    run_batches(stream.dropna(subset=TRAFFIC_COLS), f"{state_dir}/checkpoint", handle)
    return log.read(SCORED_SCHEMA)


# --- mini-batch k-means ---------------------------------------------------------------------

CENTROID_STATE_SCHEMA = "batch_id long, cluster int, centroid array<double>, weight bigint"


def stream_minibatch_kmeans(
    spark: SparkSession, source_dir: str, state_dir: str, seeds: dict, files_per_batch: int = 1
) -> DataFrame:
    """Keeps traffic centroids current: each micro-batch moves every centroid to
    the running mean of all points assigned to it so far.

    A connection counts once, however often and late it is delivered again:
    a batch leaves out the conn_ids that earlier ones have logged.

    The centroid table after each batch is written to the batch log keyed by
    batch id, so a replayed batch reuses its committed result and the model
    after a restart is the one after the last committed batch.
    """
    log, seen = BatchLog(spark, f"{state_dir}/log"), BatchLog(spark, f"{state_dir}/seen")

    def latest() -> tuple[dict, dict]:
        paths = log.paths()
        if not paths:
            return {int(c): list(v) for c, v in seeds.items()}, {int(c): 0 for c in seeds}
        rows = spark.read.schema(CENTROID_STATE_SCHEMA).parquet(paths[-1]).collect()
        return {r["cluster"]: list(r["centroid"]) for r in rows}, {r["cluster"]: r["weight"] for r in rows}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        cents, weights = latest()
        pts = assemble_features(log_new_connections(batch, batch_id, seen), TRAFFIC_COLS, "conn_id")
        aggs = round_aggregates(pts, {0: cents}, len(TRAFFIC_COLS))[0]
        for c, (size, _total, sums) in aggs.items():
            w = weights[c]
            cents[c] = [(w * m + s) / (w + size) for m, s in zip(cents[c], sums)]
            weights[c] = w + size
        rows = [(batch_id, c, cents[c], weights[c]) for c in sorted(cents)]
        log.write(spark.createDataFrame(rows, CENTROID_STATE_SCHEMA), batch_id)

    stream = feed_stream(spark, source_dir, files_per_batch, TRAFFIC_FEED)
    run_batches(stream, f"{state_dir}/checkpoint", handle)
    paths = log.paths()
    if not paths:
        return spark.createDataFrame(
            [(-1, int(c), list(v), 0) for c, v in sorted(seeds.items())], CENTROID_STATE_SCHEMA
        )
    return spark.read.schema(CENTROID_STATE_SCHEMA).parquet(paths[-1])


# --- weighted summary -------------------------------------------------------------------------

SUMMARY_STATE_SCHEMA = f"level int, {CELL_SCHEMA}"


def stream_summary(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """At most 5,000 weighted points that stand for all connections so far.

    A connection counts once, with the first delivery that has all four traffic
    counters. Each micro-batch is summarised by itself and merged with earlier
    summaries of as many batches, like the digits of a counter: the state holds
    one summary for each doubling of the number of batches. It is written to
    the batch log as a whole, so a batch that runs again adds nothing.
    """
    log, seen = BatchLog(spark, f"{state_dir}/log"), BatchLog(spark, f"{state_dir}/seen")

    def latest() -> DataFrame:
        return spark.read.schema(SUMMARY_STATE_SCHEMA).parquet(*log.paths()[-1:])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        new = log_new_connections(batch, batch_id, seen)
        cells, level = point_cells(assemble_features(new, TRAFFIC_COLS, "conn_id")), 0
        if log.paths():
            state = latest()
            taken = set(state.select(F.collect_set("level")).first()[0])
            while level in taken:
                level += 1
            cells = cells.unionByName(state.where(F.col("level") < level).drop("level"))
            rest = state.where(F.col("level") > level)
        else:
            rest = spark.createDataFrame([], SUMMARY_STATE_SCHEMA)
        merged = summarise(cells).select(F.lit(level).alias("level"), "*")
        log.write(merged.unionByName(rest), batch_id)

    stream = feed_stream(spark, source_dir, files_per_batch, TRAFFIC_FEED)
    run_batches(stream.dropna(subset=TRAFFIC_COLS), f"{state_dir}/checkpoint", handle)
    cells = latest() if log.paths() else spark.createDataFrame([], SUMMARY_STATE_SCHEMA)
    points = cell_points(summarise(cells.drop("level")))
    return points.select(*[F.col("features")[i].alias(c) for i, c in enumerate(TRAFFIC_COLS)], "weight")


# --- reference SQL for the final results (DuckDB, tables as views) ------------------

STREAM_CONNECTION_DEDUPE_SQL = """
WITH ranked AS (
  SELECT conn_id, captured_at, received_at, x3, x42,
         count(*) OVER (PARTITION BY conn_id) AS deliveries,
         row_number() OVER (PARTITION BY conn_id
                            ORDER BY received_at, captured_at NULLS FIRST, x3 NULLS FIRST, x42 NULLS FIRST) AS rn
  FROM connections
)
SELECT conn_id, captured_at, received_at AS first_received_at, deliveries, x3, x42 FROM ranked WHERE rn = 1
"""

STREAM_SERVICE_COUNTS_HOURLY_SQL = """
SELECT to_timestamp(floor(epoch(captured_at) / 3600) * 3600) AS window_start, x3 AS service,
       count(DISTINCT conn_id) AS connections, count(*) AS deliveries
FROM connections GROUP BY ALL
"""

STREAM_LATE_ARRIVALS_SQL = """
WITH ranked AS (
  SELECT conn_id, captured_at, received_at AS first_received_at,
         count(*) OVER (PARTITION BY conn_id) AS deliveries,
         row_number() OVER (PARTITION BY conn_id ORDER BY received_at, captured_at NULLS FIRST) AS rn
  FROM connections
),
firsts AS (SELECT * FROM ranked WHERE rn = 1)
SELECT to_timestamp(floor(epoch(captured_at) / 3600) * 3600) AS window_start, count(*) AS connections,
       sum(CASE WHEN epoch_us(first_received_at) - epoch_us(captured_at) > 3600000000 THEN 1 ELSE 0 END) AS late,
       sum(CASE WHEN deliveries > 1 THEN 1 ELSE 0 END) AS redelivered
FROM firsts GROUP BY ALL
"""

_TRAFFIC_NEAREST = """
WITH firsts AS (
  SELECT conn_id, min(received_at) AS first_received_at, arg_min(captured_at, received_at) AS captured_at,
         [arg_min(x23, received_at)::DOUBLE, arg_min(x24, received_at)::DOUBLE,
          arg_min(x32, received_at)::DOUBLE, arg_min(x33, received_at)::DOUBLE] AS f
  FROM connections
  WHERE x23 IS NOT NULL AND x24 IS NOT NULL AND x32 IS NOT NULL AND x33 IS NOT NULL
  GROUP BY conn_id
),
c AS (SELECT cluster, centroid AS c FROM start_centroids WHERE set_id = 7092),
nearest AS (
  SELECT conn_id, first_received_at, captured_at, cluster,
         sqrt((f[1]-c[1])*(f[1]-c[1]) + (f[2]-c[2])*(f[2]-c[2])
              + (f[3]-c[3])*(f[3]-c[3]) + (f[4]-c[4])*(f[4]-c[4])) AS distance
  FROM firsts, c
  QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY distance, cluster) = 1
)
"""

STREAM_CONNECTION_SCORING_SQL = _TRAFFIC_NEAREST + "SELECT conn_id, first_received_at, cluster, distance FROM nearest"

STREAM_CONNECTION_CLUSTER_COUNTS_SQL = _TRAFFIC_NEAREST + """
SELECT to_timestamp(floor(epoch(captured_at) / 3600) * 3600) AS window_start, cluster, count(*) AS n
FROM nearest GROUP BY ALL
"""
