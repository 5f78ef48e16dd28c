"""An append-only, exactly-once log of micro-batch outputs.

`foreachBatch` may run a micro-batch again after a failure (the checkpoint
records the batch as done only after the sink returns). Each batch's output
is therefore written to a fresh attempt folder and then committed by a
marker naming that attempt; a batch id that already has a committed marker
is skipped. Readers only see committed attempts, one per batch id, so a
replayed or half-written batch is never counted twice. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from centrik.session import list_dirs, path_exists


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> dict[int, str]:
        out: dict[int, str] = {}
        base = f"{self.root}/_commits"
        for name in list_dirs(self.spark, base):
            batch = int(name.split("-")[0])
            if batch in out or not path_exists(self.spark, f"{base}/{name}/_SUCCESS"):
                continue
            out[batch] = f"{base}/{name}"
        return out

    def committed(self, batch_id: int) -> bool:
        return batch_id in self._commits()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Writes one batch's rows unless that batch id is already committed."""
        if self.committed(batch_id):
            return
        tag = f"{batch_id:09d}-{uuid.uuid4().hex[:8]}"
        data = f"{self.root}/data/{tag}"
        df.write.mode("errorifexists").parquet(data)
        marker = self.spark.createDataFrame([(batch_id, data)], "batch_id long, path string")
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_commits/{tag}")

    def paths(self, only: int | None = None) -> list[str]:
        commits = self._commits()
        if only is not None:
            commits = {only: commits[only]} if only in commits else {}
        if not commits:
            return []
        rows = self.spark.read.parquet(*commits.values()).collect()
        return [r["path"] for r in sorted(rows, key=lambda r: r["batch_id"])]

    def read(self, schema: str | None = None, only: int | None = None) -> DataFrame:
        """All committed rows, or those of the batch `only`; an empty frame of
        `schema` when nothing is committed."""
        paths = self.paths(only)
        if not paths:
            if schema is None:
                raise ValueError(f"nothing committed under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*paths)
