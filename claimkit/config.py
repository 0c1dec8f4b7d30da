"""Where jobs keep the tables, checkpoints and logs they write.

All written state lives under the shared folder named by the session's
`spark.checkpoint.dir` setting, so every executor of a cluster sees it and
a lost executor loses nothing.  Nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written state: `spark.checkpoint.dir`, or the
    SparkContext's checkpoint folder when only that is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "claimkit writes its tables and checkpoints there")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def source_key(path: str) -> str:
    """A short stable name for an input location, so outputs of different
    inputs never mix."""
    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder for one job's written tables over one input location."""
    return f"{checkpoint_root(spark)}/claimkit/{job}/{source_key(source)}"


def hadoop_path(spark: SparkSession, path: str):
    """(FileSystem, Path, jvm) for a location, through the session's Hadoop
    configuration, for listing folders and writing marker files."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm
