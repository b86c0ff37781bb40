"""Stream sources over the exported tables, and the change log that keyed streams write.

A table can be stored as one Parquet file ``<name>.parquet`` beside the others,
or as a folder of that name holding part files (new files arriving over time).
Either way :func:`stream_table` reads it as a file stream with its explicit schema.

:class:`ChangeLog` is the sink of a streaming aggregation in update mode: the
state store keeps the current value of every key, and each micro-batch writes
only the keys it changed, into its own ``batch=<id>`` folder. A batch replayed
after a failure overwrites its folder with the same rows, so replays change
nothing; a folder without its success marker is ignored. The current table is
each key's row from its latest batch, so a micro-batch costs what it changes,
not the size of the table.
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coderank.sources.tables import SCHEMAS, table_path


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_children(spark: SparkSession, path: str) -> list[str]:
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None):
    """A file stream of one exported table, with its explicit schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(tables_dir)


class ChangeLog:
    """Rows emitted per micro-batch under ``root/batch=<id>``; the newest per key is current."""

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str]):
        self.spark, self.root, self.schema, self.keys = spark, root.rstrip("/"), schema, list(keys)

    def write(self, changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def _complete_batches(self) -> list[str]:
        return [f"{self.root}/{child}" for child in list_children(self.spark, self.root)
                if child.startswith("batch=") and "_SUCCESS" in list_children(self.spark, f"{self.root}/{child}")]

    def current(self) -> DataFrame:
        """Each key's row from the latest complete batch that wrote it (partial aggregation by key)."""
        paths = self._complete_batches()
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(f"{self.schema}, batch bigint").option("basePath", self.root).parquet(*paths)
        cols = [c for c in rows.columns if c != "batch"]
        latest = F.max_by(F.struct(*cols), F.col("batch"))
        return rows.groupBy(*self.keys).agg(latest.alias("_r")).select("_r.*")
