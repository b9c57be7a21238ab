"""Scratch directories on shared storage and helpers for materializing intermediate results."""

import atexit
import itertools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from txfeatures import fs

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder that lasts as long as the process.
    A cluster does not, because its executors could not see it.
    """
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="txfeatures-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(Path(temp_dir).as_uri())
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def get_job_folder(spark: SparkSession, root: str, job_name: str) -> str:
    """Return the job's directory under ``root``, which is stable across runs.

    If ``root`` is empty, create a scratch directory that is deleted on application exit.
    """
    if root:
        return f"{root.rstrip('/')}/{job_name}"
    job_dir = new_scratch_path(spark, job_name)
    fs.make_dirs(spark, job_dir)
    fs.delete_on_exit(spark, job_dir)
    return job_dir


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read the result back.

    This truncates the lineage, tolerates executor loss and gives the optimizer accurate size
    statistics. The files are deleted on application exit.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    materialized_df = _written(rows, path)
    fs.delete_on_exit(rows.sparkSession, path)
    return materialized_df


class Scratch:
    """Context manager that materializes DataFrames and deletes their files when the block exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, prefix)
        self._numbers = itertools.count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        fs.delete_path(self._spark, self._folder)

    def store(self, rows: DataFrame) -> DataFrame:
        return _written(rows, f"{self._folder}/{next(self._numbers)}")


class IterationMaterializer:
    """Materialize each iteration's state and delete the previous iteration's files."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._folder = new_scratch_path(spark, prefix)
        self._taken = 0

    def store(self, rows: DataFrame) -> DataFrame:
        materialized_df = _written(rows, f"{self._folder}/{self._taken}")
        if self._taken:
            fs.delete_path(rows.sparkSession, f"{self._folder}/{self._taken - 1}")
        else:
            fs.delete_on_exit(rows.sparkSession, self._folder)
        self._taken += 1
        return materialized_df


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
