"""Batch and streaming readers for Parquet tables with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txfeatures import fs, schemas
from txfeatures.sources.registry import Subject, load_subject

TABLE_SCHEMAS = {
    "txn_submissions": schemas.SUBMISSION_SCHEMA,
    "txn_topic": schemas.RECORD_SCHEMA,
    "txn_archive": schemas.ARCHIVE,
    "history_topic": schemas.RECORD_SCHEMA,
    "history_files": schemas.HISTORY_SCHEMA,
    "live_topic": schemas.RECORD_SCHEMA,
    "kv_snapshot": schemas.STORE_ENTRY_SCHEMA,
    "score_requests": schemas.SCORE_REQUEST_SCHEMA,
    "schema_versions": schemas.REGISTRY_ENTRY_SCHEMA,
    "consumer_offsets": schemas.CONSUMER_OFFSET,
}

# By default Spark skips files over a week older than the newest, such as restored or moved files.
_MAX_FILE_AGE = "3650000d"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).limit(0)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_parquet_recursive(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet file, or all files under ``path``, without partition discovery."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet file, or a growing directory tree under ``path``, as a stream.

    ``max_files`` limits the files per micro-batch, so a large backlog is processed incrementally.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The streaming file source only accepts a single file as a glob pattern.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if fs.is_file(spark, path) else path
    )


@dataclass(frozen=True)
class Tables:
    """A directory containing each table in ``TABLE_SCHEMAS`` as ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        return stream_parquet(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def subject(self, topic_name: str = schemas.TRANSACTIONS_TOPIC) -> Subject:
        return load_subject(self.read("schema_versions"), topic_name)
