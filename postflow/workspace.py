"""Where jobs keep state: output folders, stream checkpoints and lineage cuts.

Everything goes below the session's checkpoint folder (``spark.checkpoint.dir``), which a
cluster points at shared storage that survives the loss of any executor. Each job run gets a
fresh subfolder, so runs never collide and nothing has to be cleared.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# The run folders of this process.
_MADE: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one gets a fresh local folder. On a cluster that would leave each
    executor with files that no other machine sees, so there it is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="postflow-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the checkpoint root.

    Results are read from it as long as the session lives; it is removed when the session's
    process ends.
    """
    folder = f"{checkpoint_root(spark)}/postflow/{job}-{uuid.uuid4().hex[:12]}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    _MADE.add(folder)
    return folder


def remove_files(spark: SparkSession, run: str, files: Sequence[str]) -> None:
    """Remove ``files`` that a job wrote below its own run folder ``run``.

    Only folders that ``run_folder`` made for this process qualify.
    """
    if run not in _MADE:
        raise ValueError(f"{run} was not made by this process")
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    below = hadoop_path(run).toUri().getPath().rstrip("/") + "/"
    for file in files:
        path = hadoop_path(file)
        if ".." in file or not path.toUri().getPath().startswith(below):
            raise ValueError(f"{file} does not lie in {run}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, False)


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once as Parquet below ``folder`` and return the stored table.

    Cuts plan and lineage like a checkpoint, but computes the input only once: a reliable
    RDD checkpoint of an uncached plan runs it twice (once to count, once to write).
    """
    df.write.mode("errorifexists").parquet(f"{folder}/table")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` in the session's checkpoint folder, computed once.

    ``df`` is persisted first, so the checkpoint write reads the cached blocks instead of
    running the plan a second time; the cache is dropped once the checkpoint is stored.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored = cached.checkpoint(eager=True)
    cached.unpersist()
    return stored


def stored_attempts(spark: SparkSession, path: str, kind: str, number: int | str = "*") -> dict[int, str]:
    """By number, the folder of one complete attempt at each ``<kind>=<number>`` below ``path``.

    Attempts are folders that Spark has finished writing. With a ``number`` only its folder is
    looked into.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    pattern = hadoop_path(f"{path}/{kind}={number}/*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[int, str] = {}
    for status in files.globStatus(pattern) or []:
        attempt = status.getPath().getParent()
        at = int(attempt.getParent().getName().partition("=")[2])
        found[at] = min(found.get(at, attempt.toString()), attempt.toString())
    return found
