"""Streaming jobs that are run again, with and without new files."""

from datetime import datetime
from centrik.session import list_dirs, list_files, new_run_dir
from centrik.sources.connections import read_connections
from centrik.streaming.connections import stream_minibatch_kmeans, stream_scoring


def as_set(df):
    return {(r["line_id"], r["dataset"], r["point_index"], tuple(r["features"]), r["label"]) for r in df.collect()}


def test_running_centroids_count_a_connection_once(spark, sf001):
    once = read_connections(spark, sf001).dropDuplicates(["conn_id"]).limit(500).coalesce(1).cache()
    landing, state = new_run_dir(spark, "landing"), new_run_dir(spark, "centroid-state")
    seeds = {0: [0.0] * 4, 1: [500.0] * 4}
    once.write.parquet(landing)
    before = stream_minibatch_kmeans(spark, landing, state, seeds).collect()
    once.write.mode("append").parquet(landing)
    after = stream_minibatch_kmeans(spark, landing, state, seeds).collect()
    assert [(r["cluster"], r["centroid"], r["weight"]) for r in after] == [
        (r["cluster"], r["centroid"], r["weight"]) for r in before
    ]


def test_scoring_writes_a_connection_once_and_a_small_batch_as_one_file(spark):
    def land(rows, folder):
        # deliveries made up for this test
        made = spark.createDataFrame(rows, "conn_id long, received_at timestamp, x23 int")
        for c in ("x24", "x32", "x33"):
            made = made.withColumn(c, made.x23 * 0)
        made.repartition(2).write.mode("append").parquet(folder)

    landing, state = new_run_dir(spark, "landing"), new_run_dir(spark, "scoring-state")
    times = [datetime(2026, 3, 2, hour) for hour in range(4)]
    centroids = {0: [0.0] * 4, 1: [10.0, 0.0, 0.0, 0.0]}
    land([(1, times[1], 9), (1, times[0], 9), (2, times[1], 2), (3, times[1], None)], landing)
    stream_scoring(spark, landing, state, centroids, files_per_batch=10)
    land([(1, times[2], 9), (3, times[3], 4), (3, times[2], 4)], landing)
    scored = stream_scoring(spark, landing, state, centroids, files_per_batch=10)
    found = sorted((r["conn_id"], r["first_received_at"], r["cluster"], r["distance"]) for r in scored.collect())
    assert found == [(1, times[0], 1, 1.0), (2, times[1], 0, 2.0), (3, times[2], 0, 4.0)]
    for batch in list_dirs(spark, f"{state}/log/data"):
        assert len([f for f in list_files(spark, f"{state}/log/data/{batch}") if f.endswith(".parquet")]) == 1
