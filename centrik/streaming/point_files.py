"""Streaming intake of point files as they land in a folder.

Files arrive whole (every line of a file in one landing file). Each
micro-batch appends its lines to an exactly-once batch log; the checkpointed
file source guarantees a restarted job does not read a file twice. Because a
data set's dimension and point numbering depend on all of its files, the
points and the quarantine of every data set that got new lines are derived
anew from all of its logged lines, with the same rules as the batch ingest,
after the stream has caught up. Other data sets are carried over as they are.
A restart with nothing new returns the version that is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrik.io import write_parquet
from centrik.sources import point_files as pf
from centrik.sources.versions import VersionedTable
from centrik.streaming.batch_log import BatchLog
from centrik.streaming.connections import run_batches

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def stream_ingest(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Ingests landed point files; returns the current points of every data set."""
    log = BatchLog(spark, f"{state_dir}/log")
    stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    run_batches(stream, f"{state_dir}/checkpoint", handle)
    batches = log.paths()
    table = VersionedTable(spark, f"{state_dir}/output")
    done, current = table.current() or (0, None)
    if current is None or done < len(batches):
        current = table.commit(len(batches), lambda folder: _write_version(spark, log, batches[done:], current, folder))
    return spark.read.parquet(f"{current}/points").select("line_id", "dataset", "point_index", "features", "label")


def _write_version(spark: SparkSession, log: BatchLog, new: list[str], previous: str | None, folder: str) -> None:
    """Points and rejects of the data sets with lines in the `new` batches, and
    those of all other data sets as the previous version has them."""
    dataset = pf.dataset_of(F.col("file_name"))
    lines = log.read(LINE_SCHEMA)
    if previous:
        changed = spark.read.schema(LINE_SCHEMA).parquet(*new).select(dataset.alias("dataset")).distinct()
        lines = lines.withColumn("dataset", dataset).join(changed, "dataset", "left_semi").drop("dataset")
    classified = pf.classify_lines(lines)
    for name, rows in (("points", pf.valid_points(classified)), ("rejects", pf.rejected_lines(classified))):
        if previous:
            kept = spark.read.parquet(f"{previous}/{name}").join(changed, "dataset", "left_anti")
            rows = rows.unionByName(kept)
        write_parquet(rows, f"{folder}/{name}")
