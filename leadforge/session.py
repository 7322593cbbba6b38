"""Session settings, table access and shared work folders."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Every instant in the contact data is UTC, and calendar dates, hours, weekday names and
    ISO text are all derived in the session zone, so jobs call this before building plans.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write intermediate or output tables put them under this folder so that every
    executor sees them and a lost executor can be replaced without losing work. A session in
    local mode without the setting gets a fresh folder of its own: there every executor runs
    on the same machine, so a local folder is shared by all of them.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="leadforge-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder shared by all executors")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def store_step(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back.

    Whatever follows starts from the files: the step runs once, however often it is used, and
    a lost executor takes nothing of it away.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
