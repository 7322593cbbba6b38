"""Versioned snapshot folders written by streaming micro-batches.

A snapshot lives in ``<path>/v=<batch_id>``; a batch derives its version from the newest
committed version with a smaller batch id, so a replayed batch rewrites the same folder and
the newest complete version is always a consistent state.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers under ``path`` in ascending order."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_version(spark: SparkSession, path: str, ddl: str, before: int | None = None) -> DataFrame:
    """The newest committed version (older than ``before`` when given), or an empty frame."""
    found = [v for v in versions(spark, path) if before is None or v < before]
    if not found:
        return spark.createDataFrame([], ddl)
    return spark.read.parquet(posixpath.join(path, f"v={found[-1]}"))


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the snapshot of one batch, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(posixpath.join(path, f"v={batch_id}"))


def merge_changed(spark: SparkSession, path: str, ddl: str, changed: DataFrame, batch_id: int, key: str = "id") -> None:
    """New snapshot: the previous one with the changed keys' rows replaced by ``changed``.

    Only JVM joins and a union: the previous snapshot is anti-joined with the changed keys
    (one row per key, so the join never multiplies rows) and the changed rows are added.
    """
    previous = read_version(spark, path, ddl, before=batch_id)
    kept = previous.join(changed.select(key), key, "left_anti")
    write_version(kept.unionByName(changed.select(*previous.columns)), path, batch_id)


class OwnVersions:
    """Versions one running query wrote, so it can drop its own superseded snapshots.

    Only folders written by this object in the current run are ever removed, and the newest
    ``keep`` of them stay, so a replayed batch still finds the version it builds on.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 2):
        self.spark = spark
        self.path = path
        self.keep = keep
        self.written: list[int] = []

    def wrote(self, batch_id: int) -> None:
        if batch_id not in self.written:
            self.written.append(batch_id)
        self.written.sort()
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        while len(self.written) > self.keep:
            old = self.written.pop(0)
            target = jvm.org.apache.hadoop.fs.Path(posixpath.join(self.path, f"v={old}"))
            target.getFileSystem(conf).delete(target, True)
