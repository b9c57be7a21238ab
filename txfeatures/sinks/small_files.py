"""Distributed writing and listing of large numbers of small Parquet files.

Spark spends milliseconds setting up, committing and opening each file, and holds a table's entire
file listing on the driver. Arrow has much lower per-file overhead, but does not see the cluster's
file system configuration, so it is only used for directories mounted on every node.
"""

import os
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures import fs
from txfeatures.session import shuffle_partitions
from txfeatures.sinks.folders import FileLayout, write_marked

# Chunk ID within a directory and topic partition. A chunk is a sequence of whole files, and a task
# holds one chunk in memory at a time.
SHARE = "_share"
RECORDS_PER_SHARE = 20_000

_RECORDS_PER_TASK = 200_000
_NAMES_PER_BATCH = 10_000

# Spark's placeholder for a null value in a partition directory name.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def applies_to(spark: SparkSession, path: str, layout: FileLayout) -> bool:
    """Return whether the layout produces small files and ``path`` is on a mounted file system."""
    return 0 < layout.max_records <= RECORDS_PER_SHARE and fs.is_local(spark, path)


def write_shares(
    rows: DataFrame, path: str, layout: FileLayout, row_count: int | None = None
) -> None:
    """Write each ``SHARE`` chunk to files in offset order, committing with ``write_marked``.

    Each file is written atomically, and a retried task reuses the same file names. Pass
    ``row_count`` if it is known to avoid a second scan.
    """
    spark = rows.sparkSession
    partition_cols = layout.folders
    max_records = layout.max_records
    root = fs.to_local_path(spark, path)
    write_id = uuid.uuid4().hex
    keys = [*partition_cols, "partition_id", SHARE]

    def write_chunk(chunk: pa.Table) -> pa.Table:
        *values, partition_id, chunk_id = (chunk[key][0].as_py() for key in keys)
        segments = (
            f"{name}={value or _NO_VALUE}"
            for name, value in zip(partition_cols, values)
        )
        output_dir = os.path.join(root, *segments)
        os.makedirs(output_dir, exist_ok=True)
        records = chunk.drop_columns([*partition_cols, SHARE]).sort_by("record_offset")
        temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
        for file_index, start in enumerate(range(0, len(records), max_records)):
            with open(temp_path, "wb") as file:
                file.write(_serialize_records(records.slice(start, max_records)))
            name = f"part-{partition_id}-{chunk_id}-{file_index:05d}-{write_id}.snappy.parquet"
            os.replace(temp_path, f"{output_dir}/{name}")
        return chunk.select(keys).slice(0, 0)

    if row_count is None:
        row_count = rows.count()
    num_tasks = max(shuffle_partitions(spark), row_count // _RECORDS_PER_TASK)
    chunks = rows.repartition(num_tasks, *keys).groupBy(*keys)
    # Spark's writer receives no rows. It only prepares the directory and marks it as complete.
    write_marked(
        chunks.applyInArrow(write_chunk, rows.select(*keys).schema), path, layout
    )


def find_files(spark: SparkSession, root: str, layout: FileLayout) -> DataFrame:
    """List files in parallel, returning each ``path`` relative to the mounted ``root``."""

    def list_children(dirs_df: DataFrame, prefix: str) -> DataFrame:
        def scan_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            paths = (
                os.path.join(directory, entry.name)
                for batch in batches
                for directory in batch["path"].to_pylist()
                for entry in os.scandir(os.path.join(root, directory))
                if entry.name.startswith(prefix)
                and not entry.name.startswith(("_", "."))
            )
            while path_batch := list(islice(paths, _NAMES_PER_BATCH)):
                yield pa.record_batch({"path": path_batch})

        children_df = dirs_df.mapInArrow(scan_dirs, "path string")
        return children_df.repartition(shuffle_partitions(spark), "path")

    paths_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    for name in layout.folders:
        paths_df = list_children(paths_df, f"{name}=")
    return list_children(paths_df, "")


def parse_bucket_from_path(path: Column) -> Column:
    """Extract the non-null partition values from a path returned by ``find_files``."""
    return F.regexp_replace(path, f"/[^/]*$|/[a-z]+={_NO_VALUE}|[a-z]+=", "")


def _serialize_records(records: pa.Table) -> pa.Buffer:
    buffer = pa.BufferOutputStream()
    options = {
        "use_dictionary": False,
        "store_schema": False,
        "write_page_checksum": True,
    }
    pq.write_table(records, buffer, compression="snappy", **options)
    return buffer.getvalue()
