"""Readers for all supported archive layouts, tracking each row's source file."""

import re
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from txfeatures import fs
from txfeatures.functions.buckets import BUCKET_PATTERN, DAY_PATTERN, bucket_of
from txfeatures.schemas import ARCHIVE, TRANSACTION_SCHEMA, build_schema
from txfeatures.sinks.folders import PARTITION_SCHEMA
from txfeatures.sources.tables import empty_table


def read_archive(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the five transaction fields and ``source_file``, ending in ``yyyy-MM-dd/HH/mm/FILE``.

    Each path may be a table that already has this column, a plain date/hour/minute directory tree,
    or Hive-style ``dt=/hh=/mm=`` partitions of any depth. Hive-style file paths are normalized to
    the plain layout.
    """
    return reduce(
        DataFrame.unionByName, (_read_archive_path(spark, path, None) for path in paths)
    )


def read_archive_with_merged_schema(spark: SparkSession, *paths: str) -> DataFrame:
    """Like ``read_archive``, but merge the schemas of all files. This reads every file's footer."""

    def read(path: str) -> DataFrame:
        if not read_archive(spark, path).inputFiles():
            return empty_table(spark, ARCHIVE)
        merged_df = spark.read.options(
            recursiveFileLookup=True, mergeSchema=True
        ).parquet(path)
        return _read_archive_path(
            spark,
            path,
            None,
            merged_df.drop("source_file", *PARTITION_SCHEMA.names).schema,
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), map(read, paths)
    )


def scan_buckets(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Read the rows in buckets ``start`` to ``end``, inclusive, adding a ``bucket`` column.

    Days outside the range are pruned without opening their files.
    """
    if not (re.fullmatch(BUCKET_PATTERN, start) and re.fullmatch(BUCKET_PATTERN, end)):
        raise ValueError(
            f"buckets are written yyyy-MM-dd/HH/mm, not {start!r} and {end!r}"
        )
    df = _read_archive_path(spark, path, (start, end)).withColumn(
        "bucket", bucket_of(F.col("source_file"))
    )
    return df.filter(F.col("bucket").between(start, end))


def _read_archive_path(
    spark: SparkSession,
    path: str,
    bounds: tuple[str, str] | None,
    schema: StructType = TRANSACTION_SCHEMA,
) -> DataFrame:
    path = path.rstrip("/")
    entries = fs.list_dir(spark, path)
    day_dirs = [name for name in entries if re.fullmatch(f"(dt=)?{DAY_PATTERN}", name)]
    is_plain_layout = any(not name.startswith("dt=") for name in day_dirs)
    read_schema = build_schema(
        build_schema(schema, source_file=StringType()), PARTITION_SCHEMA
    )
    reader = spark.read.schema(read_schema).option(
        "recursiveFileLookup", is_plain_layout
    )

    # Streaming file sink output must be read from its root, which holds the log of committed files.
    if bounds and day_dirs and "_spark_metadata" not in entries:
        selected_dirs = [
            name for name in day_dirs if bounds[0][:10] <= name[-10:] <= bounds[1][:10]
        ]
        if not selected_dirs:
            return empty_table(spark, ARCHIVE)
        df = reader.option("basePath", path).parquet(
            *(f"{path}/{name}" for name in selected_dirs)
        )
    else:
        df = reader.parquet(path)

    if bounds:
        for depth, length in enumerate((10, 13, 16), start=1):
            partition_cols = PARTITION_SCHEMA.names[:depth]
            in_range = F.concat_ws("/", *partition_cols).between(
                bounds[0][:length], bounds[1][:length]
            )
            df = df.filter(F.col(partition_cols[-1]).isNull() | in_range)

    plain_path = F.concat_ws(
        "/", F.lit(path), *PARTITION_SCHEMA.names, "_metadata.file_name"
    )
    source_file = F.coalesce(
        "source_file",
        F.when(F.col("dt").isNotNull(), plain_path),
        "_metadata.file_path",
    )
    return df.select(*schema.names, source_file.alias("source_file"))
