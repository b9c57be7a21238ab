"""Consumers that archive a topic to time-partitioned files and quarantine undecodable records."""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from txfeatures import fs
from txfeatures.functions.buckets import bucket_at
from txfeatures.functions.clock import floor_div
from txfeatures.operators.bounded import MAX_PROBED_KEYS
from txfeatures.operators.records import decoded_whole, find_undecodable_records
from txfeatures.operators.running import running_over_points, total
from txfeatures.schemas import RECORD_SCHEMA, RECORD_ID_COLUMNS, build_schema
from txfeatures.session import shuffle_partitions
from txfeatures.sinks import small_files
from txfeatures.sinks.commits import CommitLog
from txfeatures.sinks.folders import (
    PARTITION_SCHEMA,
    FileLayout,
    append_batch,
    split_bucket,
)
from txfeatures.sinks.small_files import SHARE
from txfeatures.sources.registry import Subject
from txfeatures.sources.tables import read_parquet, read_parquet_recursive
from txfeatures.streaming.runner import Run, parse_batch_id, start_batch_sink

# Each batch closes and commits its files, so this trigger bounds the delay until data is readable.
ROTATION_INTERVAL = "60 seconds"

DEAD_LETTER = build_schema(RECORD_SCHEMA, reason=StringType(), schema_id=LongType())

# Metadata stored with each record: its topic partition, offset and 1-based batch number.
PROVENANCE = build_schema(
    partition_id=IntegerType(), record_offset=LongType(), rotation=LongType()
)

_RECORDS_PER_SHARE = 1_000_000

_BUCKET = "_bucket"

_CONTENTS = build_schema(
    rotation=LongType(),
    partitions=ArrayType(IntegerType()),
    first_offset=LongType(),
    last_offset=LongType(),
    record_count=LongType(),
)


def start_archive(
    records: DataFrame,
    subject: Subject,
    path: str,
    run: Run,
    layout: FileLayout = FileLayout(),
    quarantine: str | None = None,
) -> StreamingQuery:
    """Archive every record of a topic, partitioned by arrival minute.

    All fields of a record's writer schema are stored unchanged, even for versions registered while
    the job is running. Undecodable records are written to the ``quarantine`` directory, if given.
    """
    spark = records.sparkSession
    if fs.exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(
            f"{path} belongs to Spark's file sink, whose log would hide new files"
        )
    fs.make_dirs(spark, path)
    dead_letter_log = _open_dead_letter_log(spark, quarantine) if quarantine else None

    def write_batch(batch_df: DataFrame, label: str) -> None:
        # Cache the bucket with the batch to avoid recomputing it in every scan and filter.
        bucketed_df = batch_df.withColumn(
            _BUCKET, bucket_at(F.unix_millis("record_ts"), layout.zone)
        )
        if not dead_letter_log:
            bucketed_df = bucketed_df.drop("record_key", "topic_name", "record_ts")
        with decoded_whole(bucketed_df, subject.current()) as (decoded_df, failed_df):
            rows = decoded_df.select(
                *(
                    name
                    for name in decoded_df.columns
                    if name not in (*RECORD_SCHEMA.names, _BUCKET)
                ),
                *RECORD_ID_COLUMNS,
                F.lit(parse_batch_id(label) + 1).cast("long").alias("rotation"),
                F.col(_BUCKET).alias("bucket"),
            )
            _append(split_bucket(rows), path, label, layout)
            if dead_letter_log and not failed_df.isEmpty():
                dead_letter_log.append(failed_df.drop(_BUCKET), label)

    return start_batch_sink(records, write_batch, run)


def list_files(spark: SparkSession, path: str, layout: FileLayout) -> DataFrame:
    """Return one row per file written by ``start_archive``, with its bucket and statistics."""
    if small_files.applies_to(spark, path, layout):
        return _list_small_files(spark, fs.to_local_path(spark, path), layout)
    rows = read_parquet(spark, path, build_schema(PROVENANCE, PARTITION_SCHEMA))
    bucket = F.concat_ws("/", *layout.folders).alias("bucket")
    return rows.groupBy(bucket, "_metadata.file_name", "rotation").agg(
        F.sort_array(F.collect_set("partition_id")).alias("partitions"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        F.count("*").alias("record_count"),
    )


def start_quarantine(
    records: DataFrame, subject: Subject, path: str, run: Run
) -> StreamingQuery:
    """Write the undecodable records that other consumers skip, with their raw bytes and reason."""
    dead_letter_log = _open_dead_letter_log(records.sparkSession, path)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        dead_letter_log.append(
            find_undecodable_records(batch_df, subject.current()), label
        )

    return start_batch_sink(records, write_batch, run)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_recursive(spark, path, DEAD_LETTER)


def _open_dead_letter_log(spark: SparkSession, path: str) -> CommitLog:
    fs.make_dirs(spark, path)
    return CommitLog(spark, path, DEAD_LETTER)


def _list_small_files(spark: SparkSession, root: str, layout: FileLayout) -> DataFrame:
    """Like ``list_files``, but both list and read the files on the executors."""
    schema = build_schema(_CONTENTS, path=StringType())
    columns = PROVENANCE.names
    arrow_schema = to_arrow_schema(schema)

    def get_column_bounds(footer: pq.FileMetaData) -> dict | None:
        """Return the footer's min/max statistics, or None if they cannot summarize the file."""
        if footer.num_row_groups != 1:
            return None
        bounds = {}
        for column_chunk in map(footer.row_group(0).column, range(footer.num_columns)):
            name = column_chunk.path_in_schema
            if (
                name in columns
                and (stats := column_chunk.statistics)
                and stats.has_min_max
            ):
                bounds[name] = {stats.min_raw, stats.max_raw}
        return (
            bounds
            if len(bounds) == len(columns) and len(bounds["partition_id"]) == 1
            else None
        )

    def summarize_file(path: str) -> dict:
        file = pq.ParquetFile(pa.BufferReader(Path(root, path).read_bytes()))
        values = (
            get_column_bounds(file.metadata)
            or file.read(columns, use_threads=False).to_pydict()
        )
        partitions, offsets, rotations = (
            set(values.get(name, ())) - {None} for name in columns
        )
        return {
            "path": path,
            "rotation": min(rotations, default=None),
            "partitions": sorted(partitions),
            "first_offset": min(offsets, default=None),
            "last_offset": max(offsets, default=None),
            "record_count": file.metadata.num_rows,
        }

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [summarize_file(path) for path in batch["path"].to_pylist()]
            yield pa.RecordBatch.from_pylist(summaries, arrow_schema)

    files_df = small_files.find_files(spark, root, layout).mapInArrow(
        summarize_batches, schema
    )
    return files_df.select(
        small_files.parse_bucket_from_path(F.col("path")).alias("bucket"),
        F.substring_index("path", "/", -1).alias("file_name"),
        *_CONTENTS.names,
    )


def _append(rows: DataFrame, path: str, label: str, layout: FileLayout) -> None:
    if small_files.applies_to(rows.sparkSession, path, layout):
        append_batch(rows, path, label, layout, _write_small_files)
    else:
        repartition = (
            _assign_rolling_files if layout.max_records else _repartition_for_write
        )
        append_batch(repartition(rows, layout), path, label, layout)


def _write_small_files(rows: DataFrame, path: str, layout: FileLayout) -> None:
    chunked_df, row_count = _split_by_offset_range(
        rows, layout, small_files.RECORDS_PER_SHARE
    )
    small_files.write_shares(chunked_df, path, layout, row_count)


def _repartition_for_write(rows: DataFrame, layout: FileLayout) -> DataFrame:
    """Repartition each directory across ``layout.writers`` tasks, chunking large ones further.

    A chunk spans 2^18 offsets in four topic partitions, so at most about a million records.
    """
    writer_id = F.pmod("record_offset", F.lit(layout.writers))
    chunk_keys = [F.shiftright("partition_id", 2), F.shiftright("record_offset", 18)]
    return rows.repartition(
        shuffle_partitions(rows.sparkSession), *layout.folders, writer_id, *chunk_keys
    )


def _assign_rolling_files(rows: DataFrame, layout: FileLayout) -> DataFrame:
    """Repartition so each (directory, topic partition) group gets its own offset-ordered files.

    Each task writes a single topic partition. Large groups are split on file boundaries, so only
    the last file of a group can be partially filled.
    """
    chunked_df, _ = _split_by_offset_range(rows, layout, _RECORDS_PER_SHARE)
    partition = F.col("partition_id")
    (num_partitions,) = rows.agg(
        F.zeroifnull(F.max(partition) - F.min(partition)) + 1
    ).first()
    num_salts = -(-shuffle_partitions(rows.sparkSession) // num_partitions)
    salt = F.pmod(F.hash(*layout.folders, SHARE), F.lit(num_salts))
    assigned_df = chunked_df.withColumn(
        "_task", salt * num_partitions + F.pmod(partition, F.lit(num_partitions))
    )
    repartitioned_df = assigned_df.repartitionById(
        num_salts * num_partitions, "_task"
    ).drop(SHARE, "_task")
    return repartitioned_df.sortWithinPartitions(*layout.folders, "record_offset")


def _split_by_offset_range(
    rows: DataFrame, layout: FileLayout, records: int
) -> tuple[DataFrame, int]:
    """Split each (directory, topic partition) group by offset into chunks of about ``records``.

    Chunks align with file boundaries. Row numbering requires a shuffle, so groups that fit in one
    chunk skip it. Returns the chunked rows and the total row count, computed as a by-product.
    """
    group_cols = [*layout.folders, "partition_id"]
    chunk_size = max(records // layout.max_records, 1) * layout.max_records
    is_large, row_count = _find_large_groups(rows, group_cols, chunk_size)
    large_df = rows.where(is_large)
    small_df = rows.where(~is_large)
    numbered_df = running_over_points(
        large_df, group_cols, "record_offset", {"_nth": total(F.lit(1))}
    )
    chunked_df = numbered_df.withColumn(
        SHARE, floor_div(F.col("_nth") - 1, chunk_size)
    ).drop("_nth")
    return chunked_df.unionByName(small_df.withColumn(SHARE, F.lit(0))), row_count


def _find_large_groups(
    rows: DataFrame, group_cols: list[str], size: int
) -> tuple[Column, int]:
    """Return a predicate matching every group of more than ``size`` rows, and the total row count.

    If there are too many large groups to list, the predicate matches all rows.
    """
    key = F.xxhash64(*group_cols)
    counts_df = rows.select(key.alias("key")).rollup("key").count()
    large_df = counts_df.where(F.isnull("key") | (F.col("count") > size))
    # The rollup's grand total has a null key, so it sorts first.
    hot_keys = dict(large_df.orderBy("key").take(MAX_PROBED_KEYS + 2))
    row_count = hot_keys.pop(None, 0)
    return (
        key.isin(list(hot_keys)) if len(hot_keys) <= MAX_PROBED_KEYS else F.lit(True)
    ), row_count
