"""Jobs over the connection-record feed: checks, dedupe, features, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrik.io import write_parquet
from centrik.operators import kmeans as km
from centrik.operators import profiles
from centrik.operators.categories import category_index_table, with_category_indexes
from centrik.functions.distance import nearest
from centrik.operators.features import assemble_features, binarize
from centrik.plans import fit_reference
from centrik.session import new_run_dir, table_path
from centrik.sources import connections as cx
from centrik.sources.centroids import load_centroid_set
from centrik.sources.versions import VersionedTable

CATEGORY_COLS = ["x2", "x3", "x4"]
# The class value that marks normal traffic, trailing dot included.
NORMAL_CLASS = "normal."
DEDUPED_COLS = ["captured_at", "x1", "x2", "x3", "x4", "x5", "x6", "x23", "x24", "x32", "x33", "x42"]


def binarize_connection_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """y = 1.0 exactly when the class is 'normal.', else 0.0; null class gives null."""
    c = cx.read_connections(spark, data_dir)
    return c.select("conn_id", "received_at", "x42", binarize("x42", NORMAL_CLASS).alias("y"))


def index_connection_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked index tables for protocol, service and flag."""
    return category_index_table(cx.read_connections(spark, data_dir), CATEGORY_COLS)


def connection_feature_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning input: 0/1 normal label and category indexes for every delivered row."""
    c = cx.read_connections(spark, data_dir).select("conn_id", "received_at", "x42", *CATEGORY_COLS)
    labelled = c.withColumn("y", binarize("x42", NORMAL_CLASS))
    indexed = with_category_indexes(labelled, CATEGORY_COLS)
    return indexed.select("conn_id", "received_at", "y", "x2_index", "x3_index", "x4_index")


def record_checks(conns: DataFrame) -> DataFrame:
    """Failing delivered rows with the first rule they break."""
    return conns.select("conn_id", "received_at", cx.record_check_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def connection_record_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row that breaks a rule; written to a quarantine table."""
    failing = record_checks(cx.read_connections(spark, data_dir))
    path = write_parquet(failing, new_run_dir(spark, "connection-quarantine"))
    return spark.read.parquet(path)


# --- the deduplicated connection table ----------------------------------------------

MERGED_COLS = ["captured_at", *cx.FIELD_NAMES]


def merge_feed(spark: SparkSession, table_dir: str, source: str) -> str:
    """Upserts the delivered files under `source` into the stored table keyed by conn_id.

    The table remembers which files it holds, so merging the same files again
    changes nothing, whatever the run, and only new files are read. Earliest
    delivery wins, and deliveries add up. Returns the current version's folder,
    with its `rows` and its `files`.
    """
    table = VersionedTable(spark, table_dir)
    number, current = table.current() or (0, None)
    feed = spark.read.schema(cx.CONNECTION_SCHEMA)
    landed = spark.createDataFrame([(f,) for f in feed.parquet(source).inputFiles()], "file string")
    known = spark.read.parquet(f"{current}/files") if current else landed.limit(0)
    new = [r["file"] for r in landed.join(known, "file", "left_anti").collect()]
    if current and not new:
        return current
    rows = cx.first_deliveries(feed.parquet(*new) if new else feed.parquet(source), MERGED_COLS)
    if current:
        rows = cx.earliest_by_key(spark.read.parquet(f"{current}/rows").unionByName(rows), MERGED_COLS)

    def write(folder: str) -> None:
        write_parquet(rows, f"{folder}/rows")
        write_parquet(known.union(spark.createDataFrame([(f,) for f in new], "file string")), f"{folder}/files")

    return table.commit(number + 1, write)


def deduped_view(rows: DataFrame) -> DataFrame:
    return rows.select(
        "conn_id",
        "captured_at",
        "first_received_at",
        "deliveries",
        *[c for c in ["x1", "x2", "x3", "x4", "x5", "x6", "x23", "x24", "x32", "x33", "x42"]],
    )


def connection_feed_dedupe(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Each connection once, first delivery winning, merged into the table
    stored under `table_dir` (a new table if none is named)."""
    table = table_dir or new_run_dir(spark, "connections-merged")
    current = merge_feed(spark, table, table_path(data_dir, "connections"))
    return deduped_view(spark.read.parquet(f"{current}/rows"))


def deduped(spark: SparkSession, data_dir: str, cols=DEDUPED_COLS) -> DataFrame:
    return cx.first_deliveries(cx.read_connections(spark, data_dir), list(cols))


def connection_class_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service against class over deduplicated records, with each class's share."""
    recs = deduped(spark, data_dir, ["x3", "x42"])
    counts = recs.groupBy(F.col("x3").alias("service"), F.col("x42").alias("class")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return profiles.with_share(counts, "service", "service_total").select(
        "service", "class", "n", "service_total", "pct"
    )


TRAFFIC_COLS = ["x23", "x24", "x32", "x33"]


def connection_traffic_clusters(spark: SparkSession, data_dir: str, max_iter: int = 10) -> DataFrame:
    """Fit from set 7092 on four traffic counters; class mix of each cluster."""
    recs = deduped(spark, data_dir, ["x42", *TRAFFIC_COLS])
    # written once: the fit and the class mix both read the deduplicated points
    pts = spark.read.parquet(
        write_parquet(assemble_features(recs, TRAFFIC_COLS, "conn_id", "x42"), new_run_dir(spark, "traffic-points"))
    )
    fit = km.fit_kmeans(pts, load_centroid_set(spark, data_dir, 7092), max_iter)
    shares = profiles.cluster_label_share(km.final_assignments(pts, fit))
    return shares.select(
        "cluster",
        F.col("label").alias("class"),
        "size",
        "n",
        "pct",
        F.lit(fit.iterations).alias("iterations"),
        F.lit(fit.score).alias("score"),
    )


def traffic_drift_daily(spark: SparkSession, data_dir: str, set_id: int = 7092) -> DataFrame:
    """Per UTC capture day and traffic cluster: records, share, and how far the
    day's mix moved from that of the latest earlier day.

    Connections are reduced to one row per day and cluster before any window,
    so the windows only ever see days times clusters.
    """
    cents = load_centroid_set(spark, data_dir, set_id)
    recs = deduped(spark, data_dir, ["captured_at", *TRAFFIC_COLS]).dropna(subset=TRAFFIC_COLS)
    near = nearest(F.array(*[F.col(c).cast("double") for c in TRAFFIC_COLS]), cents)
    placed = recs.select(
        F.date_from_unix_date(F.floor(F.unix_seconds("captured_at") / F.lit(86400)).cast("int")).alias("day"),
        near.alias("a"),
    )
    one_row = placed.groupBy("day").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("a.cluster") == c).alias(f"n{c}") for c in cents],
        *[F.avg(F.when(F.col("a.cluster") == c, F.col("a.distance"))).alias(f"m{c}") for c in cents],
    )
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("cluster"), F.col(f"n{c}").alias("n"), F.col(f"m{c}").alias("mean_distance"))
            for c in sorted(cents)
        ]
    )
    daily = one_row.select("day", "total", F.inline(cells)).withColumn("share", F.col("n") / F.col("total"))
    before = F.lag("share").over(Window.partitionBy("cluster").orderBy("day"))
    changed = daily.withColumn("change", F.col("share") - before)
    drift = F.sum(F.abs("change")).over(Window.partitionBy("day")) / F.lit(2.0)
    return changed.select("day", "cluster", "n", "share", "mean_distance", "change", drift.alias("drift"))


OUTLIER_COLS = ["x1", "x5", "x6", "x23", "x24", "x32", "x33"]


def connection_outlier_ranking(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The `top` connections farthest from their nearest centroid of set 7105.

    A distributed top-k: each task keeps its best rows and only those are
    merged, so no full sort of the points is needed.
    """
    recs = deduped(spark, data_dir, ["x42", *OUTLIER_COLS])
    pts = assemble_features(recs, OUTLIER_COLS, "conn_id", "x42")
    assigned = km.assign(pts, load_centroid_set(spark, data_dir, 7105))
    best = assigned.orderBy(F.col("distance").desc(), F.col("id")).limit(top)
    w = Window.orderBy(F.col("distance").desc(), F.col("id"))
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("id").alias("conn_id"),
        "cluster",
        "distance",
        F.col("label").alias("x42"),
    )


def approx_hourly_distinct_connections(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct conn_ids per UTC capture hour (mergeable HLL sketches)."""
    c = cx.read_connections(spark, data_dir).select(cx.hour_window().alias("window_start"), "conn_id")
    return c.groupBy("window_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("conn_id", lg_k)).alias("approx_connections")
    )


# --- reference SQL (DuckDB, tables as views under their names) ----------------------

BINARIZE_CONNECTION_CLASS_SQL = """
SELECT conn_id, received_at, x42,
       (CASE WHEN x42 IS NULL THEN NULL WHEN x42 = 'normal.' THEN 1.0 ELSE 0.0 END)::FLOAT AS y
FROM connections
"""

_CATEGORY_INDEX = """
WITH v AS (
  SELECT 'x2' AS "column", x2 AS value FROM connections WHERE x2 IS NOT NULL
  UNION ALL SELECT 'x3', x3 FROM connections WHERE x3 IS NOT NULL
  UNION ALL SELECT 'x4', x4 FROM connections WHERE x4 IS NOT NULL
),
counted AS (SELECT "column", value, count(*) AS n FROM v GROUP BY "column", value),
idx AS (
  SELECT "column", value, n,
         (row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1)::DOUBLE AS "index"
  FROM counted
)
"""

INDEX_CONNECTION_CATEGORIES_SQL = _CATEGORY_INDEX + 'SELECT "column", value, n, "index" FROM idx'

CONNECTION_FEATURE_PREP_SQL = _CATEGORY_INDEX + """
SELECT c.conn_id, c.received_at,
       (CASE WHEN c.x42 IS NULL THEN NULL WHEN c.x42 = 'normal.' THEN 1.0 ELSE 0.0 END)::FLOAT AS y,
       i2."index" AS x2_index, i3."index" AS x3_index, i4."index" AS x4_index
FROM connections c
LEFT JOIN idx i2 ON i2."column" = 'x2' AND i2.value = c.x2
LEFT JOIN idx i3 ON i3."column" = 'x3' AND i3.value = c.x3
LEFT JOIN idx i4 ON i4."column" = 'x4' AND i4.value = c.x4
"""

CONNECTION_RECORD_CHECKS_SQL = (
    "SELECT conn_id, received_at, reason FROM (SELECT conn_id, received_at, CASE WHEN "
    + " OR ".join(f"x{i} IS NULL" for i in range(1, 43))
    + " THEN 'missing_field' WHEN x2 NOT IN ('tcp', 'udp', 'icmp') THEN 'bad_protocol' WHEN "
    + " OR ".join(f"x{i} < 0" for i in [1, *range(5, 25), 32, 33])
    + " THEN 'negative_count' WHEN "
    + " OR ".join(f"x{i} < 0 OR x{i} > 1" for i in [*range(25, 32), *range(34, 42)])
    + " THEN 'rate_out_of_range' WHEN NOT ends_with(x42, '.') THEN 'bad_class' END AS reason"
    + " FROM connections) WHERE reason IS NOT NULL"
)

def first_delivery_sql(cols: list[str]) -> str:
    """A `firsts` CTE: each conn_id's earliest delivery (ties: smallest row, nulls first)."""
    order = ", ".join(f"{c} NULLS FIRST" for c in cols)
    return f"""
WITH ranked AS (
  SELECT conn_id, received_at AS first_received_at, {", ".join(cols)},
         count(*) OVER (PARTITION BY conn_id) AS deliveries,
         row_number() OVER (PARTITION BY conn_id ORDER BY received_at, {order}) AS rn
  FROM connections
),
firsts AS (SELECT * FROM ranked WHERE rn = 1)
"""


CONNECTION_FEED_DEDUPE_SQL = first_delivery_sql(MERGED_COLS) + """
SELECT conn_id, captured_at, first_received_at, deliveries, x1, x2, x3, x4, x5, x6, x23, x24, x32, x33, x42
FROM firsts
"""

CONNECTION_CLASS_BY_SERVICE_SQL = first_delivery_sql(["x3", "x42"]) + """,
counted AS (SELECT x3 AS service, x42 AS class, count(*) AS n FROM firsts GROUP BY x3, x42)
SELECT service, class, n, sum(n) OVER (PARTITION BY service) AS service_total,
       n * 100.0 / sum(n) OVER (PARTITION BY service) AS pct
FROM counted
"""

CONNECTION_OUTLIER_RANKING_SQL = first_delivery_sql(["x42", *OUTLIER_COLS]) + """,
pts AS (
  SELECT conn_id, x42, [x1::DOUBLE, x5::DOUBLE, x6::DOUBLE, x23::DOUBLE, x24::DOUBLE, x32::DOUBLE, x33::DOUBLE] AS f
  FROM firsts
  WHERE x1 IS NOT NULL AND x5 IS NOT NULL AND x6 IS NOT NULL AND x23 IS NOT NULL
    AND x24 IS NOT NULL AND x32 IS NOT NULL AND x33 IS NOT NULL
),
c AS (SELECT cluster, centroid AS c FROM start_centroids WHERE set_id = 7105),
d AS (
  SELECT conn_id, x42, cluster,
         sqrt((f[1]-c[1])*(f[1]-c[1]) + (f[2]-c[2])*(f[2]-c[2]) + (f[3]-c[3])*(f[3]-c[3])
              + (f[4]-c[4])*(f[4]-c[4]) + (f[5]-c[5])*(f[5]-c[5]) + (f[6]-c[6])*(f[6]-c[6])
              + (f[7]-c[7])*(f[7]-c[7])) AS distance
  FROM pts, c
),
nearest AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY distance, cluster) = 1
)
SELECT (row_number() OVER (ORDER BY distance DESC, conn_id))::INTEGER AS rank, conn_id, cluster, distance, x42
FROM nearest
QUALIFY row_number() OVER (ORDER BY distance DESC, conn_id) <= 100
"""


# Reference SQL (DuckDB): first deliveries, the set-7092 fit unrolled, class mix per cluster.
CONNECTION_TRAFFIC_CLUSTERS_SQL = fit_reference.fit_label_share_sql(
    first_delivery_sql(["x42", *TRAFFIC_COLS]).strip()[len("WITH "):]
    + ", pts AS (SELECT conn_id AS id, [x23::DOUBLE, x24::DOUBLE, x32::DOUBLE, x33::DOUBLE] AS f, x42 AS label"
    " FROM firsts WHERE x23 IS NOT NULL AND x24 IS NOT NULL AND x32 IS NOT NULL AND x33 IS NOT NULL)",
    fit_reference.centroid_set_sql(7092),
    4,
    10,
    "class",
)


TRAFFIC_DRIFT_DAILY_SQL = first_delivery_sql(["captured_at", *TRAFFIC_COLS]) + """,
c AS (SELECT cluster, centroid AS c FROM start_centroids WHERE set_id = 7092),
near AS (
  SELECT conn_id, (captured_at AT TIME ZONE 'UTC')::DATE AS day, cluster,
         sqrt((x23-c[1])*(x23-c[1]) + (x24-c[2])*(x24-c[2]) + (x32-c[3])*(x32-c[3]) + (x33-c[4])*(x33-c[4])) AS d
  FROM firsts, c
  WHERE x23 IS NOT NULL AND x24 IS NOT NULL AND x32 IS NOT NULL AND x33 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY d, cluster) = 1
),
cells AS (
  SELECT days.day, c.cluster, count(near.d) AS n, avg(near.d) AS mean_distance
  FROM (SELECT DISTINCT day FROM near) days CROSS JOIN c LEFT JOIN near ON near.day = days.day AND near.cluster = c.cluster
  GROUP BY ALL
),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY day) AS share FROM cells),
changes AS (SELECT *, share - lag(share) OVER (PARTITION BY cluster ORDER BY day) AS change FROM shares)
SELECT day, cluster, n, share, mean_distance, change, sum(abs(change)) OVER (PARTITION BY day) / 2 AS drift
FROM changes
"""
