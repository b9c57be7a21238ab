"""Helpers for directories and small JSON files on any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def to_local_path(spark: SparkSession, path: str) -> str:
    """Return the operating system path for ``path``, which must satisfy ``is_local``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names directly under ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path`` in this session."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def overlaps(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    first_uri, second_uri = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (first, second)
    )
    return first_uri.startswith(second_uri) or second_uri.startswith(first_uri)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a temporary path. Callers must only pass paths they wrote in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Like ``delete_path``, but deferred to application exit, for paths a lazy result may read."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value, indent=2).encode())
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, value: Any) -> None:
    """Write a new JSON file atomically, so a failed job cannot leave a partial file at ``path``."""
    write_json(spark, f"{path}.partial", value)
    move(spark, f"{path}.partial", path)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
