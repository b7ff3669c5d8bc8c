"""Where jobs write their tables and reports.

Jobs write into the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir`` or the SparkContext's checkpoint
directory), so that every executor sees the same files and a lost executor
never loses a written result.  Only a local-mode session without any
checkpoint folder gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the session, creating one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="revstat-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/revstat/{job}/{uuid.uuid4().hex}"


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in name order, in whatever file system it names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return sorted(f.getPath().toString() for f in found or [])


def completed(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose Spark job finished, in name order."""
    return [p.rsplit("/", 1)[0] for p in matching(spark, f"{pattern}/_SUCCESS")]


def next_numbered(spark: SparkSession, path: str, prefix: str = "version") -> str:
    """A folder ``<prefix>=<number>`` under ``path`` above all numbers used there, failed jobs included."""
    used = matching(spark, f"{path}/{prefix}=*")
    number = int(used[-1].rsplit("=", 1)[1]) + 1 if used else 0
    return f"{path}/{prefix}={number:08d}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new run folder and read it back, so that steps that share it compute it once."""
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
