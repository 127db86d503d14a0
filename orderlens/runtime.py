"""Session-level helpers: the shared work folder and lineage cuts.

Work files (checkpoints, job outputs, stream state) live under the folder
the session names in ``spark.checkpoint.dir``. On a cluster that setting
must name shared storage; only a local session without one gets a fresh
folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="orderlens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run's output under the shared work folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that the session can read."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def date_files_by_name(spark: SparkSession, path: str) -> int:
    """Make the data files of a folder that the caller wrote look modified one after another, in the order of their names.

    File streams take the oldest files first. Returns the number of files;
    fails where the store keeps no such times.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted((f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-")), key=lambda f: f.getName())
    start = int(time.time() - len(files)) * 1000
    times = [start + 1000 * i for i in range(len(files))]
    for file, at in zip(files, times):
        fs.setTimes(file, at, -1)
    if [fs.getFileStatus(file).getModificationTime() for file in files] != times:
        raise RuntimeError(f"cannot set modification times in {path}; use a checkpoint folder in a store that keeps them")
    return len(files)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to reliable storage and continue from the stored copy.

    Used where later steps must see exactly the same rows, and partition
    assignment, that one computation produced.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
