"""Table locations, scratch space and the few file-system calls Spark lacks.

Tables are Parquet folders addressed by URI, so they work the same on a local
disk, HDFS or an object store.  Scratch space always lives under the shared
folder the session names in ``spark.checkpoint.dir``; a machine-local folder
would vanish with the executor that wrote it.  Only a local-mode session
without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _jvm_path(spark: SparkSession, path: str):
    # Spark has no Python API for listing or deleting folders, so the Hadoop
    # FileSystem of the session's JVM is used; it serves every URI scheme the
    # cluster can read (file, hdfs, s3a, abfs, gs).
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up only where it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="farebox-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_workspace(spark: SparkSession, label: str = "work") -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    base = shared_dir(spark).rstrip("/")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base}/farebox-{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible entries of a folder (none if it is absent)."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return [n for n in names if not n.startswith(("_", "."))]


def file_size(spark: SparkSession, path: str) -> int:
    """Length in bytes of a file (-1 if it is absent)."""
    fs, p = _jvm_path(spark, path)
    return int(fs.getFileStatus(p).getLen()) if fs.exists(p) else -1


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the current run."""
    fs, p = _jvm_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _jvm_path(spark, path)
    fs.create(p, True).close()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file that is either whole or absent."""
    fs, p = _jvm_path(spark, f"{path}.part")
    out = fs.create(p, True)
    out.write(content)
    out.close()
    fs.rename(p, _jvm_path(spark, path)[1])


def read_file(spark: SparkSession, path: str) -> bytes:
    """The content of a small file."""
    fs, p = _jvm_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def partition_dir(table_path: str, column: str, value: dt.date | str) -> str:
    return f"{table_path.rstrip('/')}/{column}={value}"


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: T.StructType
) -> DataFrame:
    """Read a Parquet table with a fixed schema; an absent table reads as empty."""
    if not list_children(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
