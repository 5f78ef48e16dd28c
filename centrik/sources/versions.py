"""A stored table that is replaced as a whole, one committed version at a time.

Every attempt to write a version gets a folder of its own, and a version
counts only once its marker exists. An attempt that stopped half-way is never
read and never in the way of the next one. Nothing is overwritten or removed.
One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from centrik.session import create_marker, list_files


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> tuple[int, str] | None:
        """(number, folder) of the latest committed version, if there is one."""
        names = list_files(self.spark, f"{self.root}/committed")
        if not names:
            return None
        return int(names[-1].split("-")[0]), f"{self.root}/versions/{names[-1]}"

    def commit(self, number: int, write: Callable[[str], None]) -> str:
        """Calls `write` with a new folder, then makes that folder version `number`."""
        name = f"{number:09d}-{uuid.uuid4().hex[:8]}"
        write(f"{self.root}/versions/{name}")
        create_marker(self.spark, f"{self.root}/committed/{name}")
        return f"{self.root}/versions/{name}"
