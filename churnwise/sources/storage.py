"""Where jobs keep the tables and models they write.

Jobs that store intermediate or final results write them below the
session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster must name shared storage that every executor can reach. When the
setting is missing and Spark runs in local mode, a private folder on the
local disk is registered as the checkpoint folder; on a cluster the job
stops and asks for the setting instead.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering a local one in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnwise-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that "
            "every executor can reach before running jobs that store results"
        )
    return sc.getCheckpointDir().rstrip("/")


def _content_stamp(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of an input's files, so that replaced inputs are told apart."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(location):
        return path
    found = [(f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files.listStatus(location)]
    return f"{path}|{sorted(found)}"


def job_folder(spark: SparkSession, name: str, *inputs: str) -> str:
    """A stable folder for one job's stored output, keyed by its inputs and their present content."""
    key = hashlib.sha1("|".join(_content_stamp(spark, i) for i in inputs).encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/churnwise/{name}-{key}"


def stream_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder of a stream's state and result, the same in every session and while its input grows."""
    shared_root(spark)
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_root(spark)
    return f"{root.rstrip('/')}/churnwise/{name}-{hashlib.sha1(source.encode('utf-8')).hexdigest()[:12]}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table (or partitioned table) can be read at ``path``."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    location = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(location)) if files.exists(location) else []


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Total size of the files below ``folder``."""
    location = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(location).getLength()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling job has made itself."""
    location = spark._jvm.org.apache.hadoop.fs.Path(folder)
    location.getFileSystem(spark._jsc.hadoopConfiguration()).delete(location, True)
