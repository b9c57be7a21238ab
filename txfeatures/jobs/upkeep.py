"""Archive maintenance jobs. Each writes under a new root and never modifies the source archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType

from txfeatures import fs
from txfeatures.audits.archive import count_missing_transactions
from txfeatures.functions.buckets import bucket_at, bucket_of, folder_day_of
from txfeatures.functions.clock import LAST_MILLIS, SECOND, zone_offset_millis
from txfeatures.jobs.backfill import RowCounts
from txfeatures.operators.bounded import broadcast_if_small
from txfeatures.operators.repeat import replicate_rows
from txfeatures.operators.running import running_over_points, total
from txfeatures.operators.skew import find_hot_keys
from txfeatures.schemas import (
    ARCHIVE,
    TIMESTAMP_MILLIS,
    TRANSACTION_SCHEMA,
    USER_TIME_KEYS,
    build_schema,
)
from txfeatures.session import shuffle_partitions
from txfeatures.sinks.folders import FileLayout, read_partitioned, write_partitioned
from txfeatures.sources.archive import read_archive
from txfeatures.sources.registry import Subject
from txfeatures.sources.tables import read_parquet
from txfeatures.workspace import materialize

ROWS_PER_FILE = 10_000_000
MIN_ROWS_PER_FILE = 250_000

CLEAN_ARCHIVE_SCHEMA = build_schema(
    ARCHIVE, copies=LongType(), shares_millisecond=BooleanType()
)
REPARTITIONED_ARCHIVE_SCHEMA = build_schema(ARCHIVE, utc_offset_seconds=IntegerType())


def compact(
    archive_df: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact the archive into a few large files per arrival date, keeping each row's source file.

    Overwrites ``root/compacted``. Each file is written by its own task and holds at most roughly
    ``rows_per_file`` rows, so large date partitions are written in parallel and small ones by a
    single task. Returns the compacted rows with their ``folder_day`` and ``output_file``.
    """
    spark = archive_df.sparkSession
    path = f"{root}/compacted"
    partition_date = folder_day_of(F.col("source_file")).alias("dt")
    dated_df = archive_df.select(*ARCHIVE.names, partition_date)
    source_counts_df = archive_df.groupBy("source_file").count()
    daily_counts_df = materialize(
        source_counts_df.groupBy(partition_date).agg(F.sum("count").alias("size")),
        "archived-days",
    )
    (input_count,) = daily_counts_df.agg(F.zeroifnull(F.sum("size"))).first()
    # Use smaller files for a small archive to preserve parallelism.
    target_file_rows = min(
        rows_per_file, max(input_count / shuffle_partitions(spark), MIN_ROWS_PER_FILE)
    )
    files_per_day_df = daily_counts_df.select(
        "dt", F.ceil(F.col("size") / target_file_rows).alias("files")
    )
    FileLayout("day").replace(
        _repartition_by_file_count(dated_df, files_per_day_df).write, path
    )

    written_df = read_parquet(spark, path, build_schema(ARCHIVE, dt=StringType()))
    RowCounts(input_count, written_df.count()).checked("compaction")
    return written_df.select(
        *ARCHIVE.names,
        F.col("dt").alias("folder_day"),
        F.col("_metadata.file_name").alias("output_file"),
    )


def _repartition_by_file_count(df: DataFrame, files_per_day_df: DataFrame) -> DataFrame:
    """Distribute each day's rows evenly across the number of partitions given by ``files``."""
    (num_partitions,) = files_per_day_df.agg(F.sum("files")).first()
    if not num_partitions:
        return df
    date_key = F.coalesce(F.replace("dt", F.lit("-")).try_cast("long"), F.lit(-1))
    running_sums = {"end": total(F.col("files"))}
    files_per_day_df = running_over_points(
        files_per_day_df.withColumn("digits", date_key), [], "digits", running_sums
    )
    # Salt the hash with the input partition ID so heavily duplicated rows are spread out too.
    file_index = F.pmod(
        F.hash(*TRANSACTION_SCHEMA.names).cast("long") + F.spark_partition_id(), "files"
    )
    joined_df = df.join(broadcast_if_small(files_per_day_df), "dt")
    assigned_df = joined_df.select(
        *df.columns, (F.col("end") - 1 - file_index).cast("int").alias("file")
    )
    return assigned_df.repartitionById(num_partitions, "file").drop("file")


def deduplicate_archive(archive_df: DataFrame) -> DataFrame:
    """Return one row per distinct transaction, with its minimum source file and ``copies`` count.

    Duplicates match on all five fields. Distinct transactions with the same user and millisecond
    are all kept and flagged with ``shares_millisecond``.
    """
    hot_keys = find_hot_keys(archive_df, USER_TIME_KEYS)
    # A single shuffle co-locates both duplicates and transactions with the same user and timestamp.
    non_skewed_df = _aggregate_duplicates(
        archive_df.filter(~hot_keys.match).repartition(*USER_TIME_KEYS)
    )
    counted_df = non_skewed_df.withColumn(
        "count", F.count("*").over(Window.partitionBy(*USER_TIME_KEYS))
    )
    if hot_keys:
        skewed_df = materialize(
            _aggregate_duplicates(archive_df.filter(hot_keys.match)), "crowded-moments"
        )
        hot_key_counts_df = skewed_df.groupBy(*USER_TIME_KEYS).count()
        counted_df = counted_df.unionByName(
            skewed_df.join(F.broadcast(hot_key_counts_df), list(USER_TIME_KEYS))
        )
    return counted_df.select(
        *ARCHIVE.names, "copies", (F.col("count") > 1).alias("shares_millisecond")
    )


def _aggregate_duplicates(archive_df: DataFrame) -> DataFrame:
    return archive_df.groupBy(*TRANSACTION_SCHEMA.names).agg(
        F.min("source_file").alias("source_file"), F.count("*").alias("copies")
    )


def write_clean_archive(
    archive_df: DataFrame, root: str, layout: FileLayout = FileLayout("day")
) -> DataFrame:
    """Overwrite ``root/clean`` with the output of ``deduplicate_archive`` and read it back."""
    deduplicated_df = deduplicate_archive(archive_df).withColumn(
        "bucket", bucket_of(F.col("source_file"))
    )
    path = write_partitioned(deduplicated_df, root, "clean", layout)
    return read_partitioned(archive_df.sparkSession, path, CLEAN_ARCHIVE_SCHEMA).drop(
        "bucket"
    )


def repartition_by_local_time(
    archive_df: DataFrame, root: str, layout: FileLayout
) -> DataFrame:
    """Write all rows to ``root/refiled``, partitioned by transaction time in the layout's zone.

    Overwrites previous output. Returns the rows with their ``bucket`` and ``utc_offset_seconds``,
    which disambiguates local times that repeat when clocks go back. Timestamps outside the years
    1970 to 9999 get a null offset and the bucket ``unknown``.
    """
    timestamp = F.when(
        F.col(TIMESTAMP_MILLIS).between(0, LAST_MILLIS), F.col(TIMESTAMP_MILLIS)
    )
    offset_seconds = F.when(
        timestamp.isNotNull(), zone_offset_millis(timestamp, layout.zone) / SECOND
    ).cast("int")
    local_time_columns = {
        "utc_offset_seconds": offset_seconds,
        "bucket": bucket_at(timestamp, layout.zone),
    }
    path = write_partitioned(
        archive_df.withColumns(local_time_columns), root, "refiled", layout
    )
    repartitioned_df = read_partitioned(
        archive_df.sparkSession, path, REPARTITIONED_ARCHIVE_SCHEMA
    )
    return repartitioned_df.select(*ARCHIVE.names, "bucket", "utc_offset_seconds")


def restore_missing(
    records_df: DataFrame,
    subject: Subject,
    archive_df: DataFrame,
    root: str,
    layout: FileLayout = FileLayout("day"),
) -> DataFrame:
    """Restore topic transactions that are missing from the archive, each in its record's bucket.

    Appends to ``root/restored`` and returns its full contents, which are treated as part of the
    archive from then on. Restored rows count as archived, so reruns are idempotent, even after an
    interruption. Use this for records that the archiver will never write.
    """
    spark = records_df.sparkSession
    path = f"{root}/restored"
    fs.make_dirs(spark, path)
    missing_df = count_missing_transactions(
        records_df, subject, archive_df.unionByName(read_archive(spark, path))
    )
    restored_df = layout.arrange(replicate_rows(missing_df.drop("sent"), "missing"))
    layout.configure(restored_df.write).mode("append").parquet(path)
    return read_partitioned(spark, path, TRANSACTION_SCHEMA)
