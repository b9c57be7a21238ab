"""Spark session setup and concurrent job execution."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_PARALLEL_DISCOVERY_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Call-site capture adds several JVM calls to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the package defaults, overridden by ``conf``.

    Local sessions use one shuffle partition per core and list directories on the driver. These
    settings do not affect job results. Object-store endpoints and credentials belong in the
    cluster configuration (``spark.hadoop.fs.s3a.*``).
    """
    builder = SparkSession.builder.appName("txfeatures").config(
        map={**DEFAULTS, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        local_defaults = {
            _SHUFFLE_PARTITIONS: sc.defaultParallelism,
            _PARALLEL_DISCOVERY_THRESHOLD: 100_000,
        }
        for key, value in local_defaults.items():
            spark.conf.set(key, spark.conf.get(key, None) or value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of partitions that the session gives a shuffle, before small ones are merged."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get(_SHUFFLE_PARTITIONS))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently, raising any failure after all have finished.

    Actions inherit the caller's job group, so stopping a stream cancels them too.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
