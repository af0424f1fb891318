"""An exactly-once batch log on any Hadoop-compatible file system.

Each micro-batch writes its outputs into a fresh folder of its own and then
records a commit marker naming that folder. Readers see committed folders
only. A batch replayed after a restart finds its marker and is skipped, or,
if it stopped before the marker, is written again into a new folder while the
unfinished one stays unread. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """A table without rows, which the optimizer knows to be empty, so that joins with it cost nothing."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])


class BatchLog:
    """Committed batch folders: ``root/batches/<id>-<token>``, marked by ``root/commits/<id>.<token>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _folder(self, batch_id: int, token: str) -> str:
        return f"{self.root}/batches/{batch_id:012d}-{token}"

    def committed(self) -> dict[int, str]:
        """Committed batch ids and their folders."""
        commits = self._path(f"{self.root}/commits")
        if not self._fs.exists(commits):
            return {}
        out = {}
        for status in self._fs.listStatus(commits):
            batch, _, token = status.getPath().getName().partition(".")
            if batch.isdigit() and token:
                out[int(batch)] = self._folder(int(batch), token)
        return out

    def is_committed(self, batch_id: int) -> bool:
        return batch_id in self.committed()

    def last(self) -> tuple[int, str] | None:
        done = self.committed()
        if not done:
            return None
        batch_id = max(done)
        return batch_id, done[batch_id]

    def run_once(self, batch_id: int, write: Callable[[str], None]) -> bool:
        """Run ``write(folder)`` for a batch not yet committed, then commit it; False if already done."""
        if self.is_committed(batch_id):
            return False
        token = uuid.uuid4().hex
        write(self._folder(batch_id, token))
        self._fs.create(self._path(f"{self.root}/commits/{batch_id:012d}.{token}"), False).close()
        return True

    def read(self, part: str, schema: str) -> DataFrame:
        """The union of ``part`` over all committed batches (empty when none)."""
        folders = [f"{folder}/{part}" for folder in self.committed().values()]
        folders = [f for f in folders if self._fs.exists(self._path(f))]
        if not folders:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def read_last(self, part: str, schema: str) -> DataFrame:
        """``part`` of the last committed batch (empty when none)."""
        last = self.last()
        if last is None or not self._fs.exists(self._path(f"{last[1]}/{part}")):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{last[1]}/{part}")
