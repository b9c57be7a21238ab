"""Snappy-compressed Parquet partitioned by date, hour and minute."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from txfeatures import fs
from txfeatures.functions.buckets import UNKNOWN
from txfeatures.functions.clock import LOCAL_ZONE
from txfeatures.schemas import build_schema

PARTITION_GRANULARITIES = ("day", "hour", "minute")
PARTITION_SCHEMA = build_schema(dt=StringType(), hh=StringType(), mm=StringType())

# Writer tasks per output partition at each granularity, regardless of partition size.
WRITERS_PER_PARTITION = {"day": 16, "hour": 4, "minute": 1}


@dataclass(frozen=True)
class FileLayout:
    """Settings for splitting rows into ``dt=/hh=/mm=`` partitions and files.

    Bucket components finer than ``depth`` are stored as data columns, so the minute is always kept.
    ``max_records`` limits the rows per file; 0 means no limit. Partitions use the time zone
    ``zone``, an IANA name or an offset.
    """

    depth: str = "minute"
    max_records: int = 0
    zone: str = LOCAL_ZONE

    def __post_init__(self) -> None:
        if self.depth not in PARTITION_GRANULARITIES:
            raise ValueError(
                f"depth must be one of {', '.join(PARTITION_GRANULARITIES)}, not {self.depth!r}"
            )

    @property
    def folders(self) -> list[str]:
        return PARTITION_SCHEMA.names[: PARTITION_GRANULARITIES.index(self.depth) + 1]

    @property
    def writers(self) -> int:
        return WRITERS_PER_PARTITION[self.depth]

    def configure(self, writer: DataFrameWriter) -> DataFrameWriter:
        return writer.partitionBy(*self.folders).options(
            compression="snappy", maxRecordsPerFile=self.max_records
        )

    def replace(self, writer: DataFrameWriter, path: str) -> None:
        """Overwrite the entire dataset at ``path``."""
        writer = self.configure(writer).option("partitionOverwriteMode", "static")
        writer.mode("overwrite").parquet(path)

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Derive partition columns from ``bucket`` and rebalance to limit small files and skew."""
        return rebalance_for_write(split_bucket(rows), self.folders, self.writers)


def rebalance_for_write(
    rows: DataFrame, partition_cols: Sequence[str], num_writers: int
) -> DataFrame:
    """Shuffle each output partition to ``num_writers`` tasks, which Spark splits further if large.

    Without this, every task would write a file to every partition.
    """
    salted = rows.withColumn("_writer", F.spark_partition_id() % num_writers)
    return salted.hint("rebalance", *partition_cols, "_writer").drop("_writer")


def split_bucket(rows: DataFrame) -> DataFrame:
    """Replace ``bucket`` with ``dt``, ``hh`` and ``mm``. Unknown buckets get a null hour and minute."""
    known_bucket = F.nullif(F.col("bucket"), F.lit(UNKNOWN))
    parts = (
        F.substring("bucket", 1, 10),
        F.substring(known_bucket, 12, 2),
        F.substring(known_bucket, 15, 2),
    )
    return rows.withColumns(dict(zip(PARTITION_SCHEMA.names, parts))).drop("bucket")


def write_partitioned(
    rows: DataFrame, root: str, dataset: str, layout: FileLayout
) -> str:
    """Write rows to ``root/dataset`` in one batch, partitioned by ``bucket``, and return the path.

    Any existing dataset is overwritten. Nothing else under ``root`` is modified.
    """
    path = f"{root}/{dataset}"
    layout.replace(layout.arrange(rows).write, path)
    return path


def write_marked(rows: DataFrame, path: str, layout: FileLayout) -> None:
    """Overwrite ``path`` with rows prepared for ``layout``, adding ``_SUCCESS`` on completion."""
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    layout.replace(writer, path)


def append_batch(
    rows: DataFrame,
    path: str,
    label: str,
    layout: FileLayout,
    write: Callable[[DataFrame, str, FileLayout], None] = write_marked,
) -> None:
    """Append a micro-batch prepared for ``layout`` to the partitions under ``path`` exactly once.

    The batch is fully staged in a hidden directory and then moved into place. A retried batch either
    resumes its move or is skipped, so readers see plain Parquet files and need no commit log.
    """
    spark = rows.sparkSession
    staging_path = f"{path}/_batches/{label}"
    last_label_path = f"{path}/_batches/{get_stream_id(label)}.last"
    needs_staging = not fs.exists(spark, f"{staging_path}/_SUCCESS")
    if needs_staging:
        if (
            fs.exists(spark, last_label_path)
            and fs.read_json(spark, last_label_path) == label
        ):
            return
        write(rows, staging_path, layout)
    _merge_directories(spark, staging_path, path)
    fs.write_json(spark, last_label_path, label)
    if needs_staging:
        fs.delete_path(spark, staging_path)


def get_stream_id(label: str) -> str:
    """Return the label prefix shared by all micro-batches of a stream."""
    return label.rpartition(".")[0] or label


def _merge_directories(spark: SparkSession, source: str, target: str) -> None:
    """Recursively merge ``source`` into ``target``, moving each new directory with a single rename."""
    for name in fs.list_dir(spark, source):
        if name.startswith(("_", ".")):
            continue
        if "=" in name and fs.exists(spark, f"{target}/{name}"):
            _merge_directories(spark, f"{source}/{name}", f"{target}/{name}")
        else:
            fs.move(spark, f"{source}/{name}", f"{target}/{name}")


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset of any partition granularity and rebuild its ``bucket`` column."""
    rows = spark.read.schema(build_schema(schema, PARTITION_SCHEMA)).parquet(path)
    return rows.select(
        *schema.names, F.concat_ws("/", *PARTITION_SCHEMA.names).alias("bucket")
    )
