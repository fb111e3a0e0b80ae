"""Durable scratch storage for lineage cuts, round state and job outputs.

Everything goes under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only when a session has none (a local session or a test) is a fresh local folder made
and registered. Writers never overwrite or delete: each attempt writes a new folder and
readers take the first attempt that committed (holds ``_SUCCESS``).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Nothing reads a stored step's shuffle files again, so Spark may delete them at once.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering a fresh local one only when unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="wikirank-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path under the checkpoint root that no earlier run used."""
    return f"{checkpoint_root(spark)}/wikirank/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def file_count(spark: SparkSession, path: str) -> int:
    """How many files ``path`` holds: 1 for a file, 0 when there is none."""
    fs, p = _fs_path(spark, path)
    return int(fs.getContentSummary(p).getFileCount()) if fs.exists(p) else 0


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first attempt folder under ``folder`` whose write committed, if any."""
    fs, _ = _fs_path(spark, folder)
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*/_SUCCESS"))
    if not found:
        return None
    return sorted(str(s.getPath().getParent().toString()) for s in found)[0]


def committed_children(spark: SparkSession, folder: str, depth: int = 1) -> list[str]:
    """Folders ``depth`` levels below ``folder`` whose write committed (they hold
    ``_SUCCESS``)."""
    fs, _ = _fs_path(spark, folder)
    jvm = spark.sparkContext._jvm
    stars = "/".join(["*"] * depth)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{stars}/_SUCCESS")) or []
    return sorted(str(s.getPath().getParent().toString()) for s in found)


def join_side(df: DataFrame) -> DataFrame:
    """``df`` ready to be joined as the side with one row per key. It is rebalanced, so that both
    sides are shuffled for the join: adaptive execution then broadcasts it if its measured size
    allows, and else splits the rows of a hot key over tasks."""
    return df.hint("rebalance")


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Compute ``df`` once and cut its lineage by writing it as Parquet and reading it back.

    With ``folder``, the data goes to a new attempt folder below it (durable,
    restartable state, see :func:`read_committed`); otherwise to a new folder under the
    checkpoint root. One job either way, and both survive the loss of an executor.
    """
    return cut_lineage(df, folder)[0]


def cut_lineage(df: DataFrame, folder: str | None = None) -> tuple[DataFrame, str]:
    """Like :func:`materialize`, also returning the written folder, so that a loop can
    remove the folders of steps it no longer needs (:func:`remove_own_folder`)."""
    spark = df.sparkSession
    if folder is None:
        path = new_folder(spark, "stage")
    else:
        path = f"{folder.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.parquet(path), path


def move_into_place(spark: SparkSession, written: str, path: str) -> None:
    """Rename a finished folder, so that ``path`` exists only when complete."""
    fs, p = _fs_path(spark, written)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)):
        raise RuntimeError(f"could not move {written} to {path}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote with :func:`cut_lineage`; nothing else."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def read_committed(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the committed Parquet attempt under ``folder``, or None when there is none."""
    attempt = committed_attempt(spark, folder)
    return spark.read.parquet(attempt) if attempt else None
