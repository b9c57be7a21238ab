"""Write records partitioned by schema version and read them back as a single table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from txfeatures import fs
from txfeatures.functions.avro import HEADER_BYTES, header
from txfeatures.operators.records import decode
from txfeatures.schemas import RECORD_ID_COLUMNS, build_schema
from txfeatures.sources.registry import SchemaVersion, Subject
from txfeatures.sources.tables import empty_table, read_parquet

_RECORD_POSITION_SCHEMA = build_schema(
    partition_id=IntegerType(), record_offset=LongType()
)


def write_versions(records_df: DataFrame, subject: Subject, root: str) -> None:
    """Write each schema version's records to its own directory, with only that version's fields.

    Records are filtered by header, so each is decoded once regardless of the number of versions.
    """
    for version in subject.versions:
        record_header = F.substring("record_value", 1, HEADER_BYTES)
        version_df = records_df.filter(record_header == header(version.schema_id))
        field_names = version.spark_schema.names
        decoded_df = decode(
            version_df, Subject(subject.name, (version,)), field_names
        ).select(*RECORD_ID_COLUMNS, *field_names)
        decoded_df.write.mode("overwrite").parquet(_folder(root, version))


def read_versions(spark: SparkSession, subject: Subject, root: str) -> DataFrame:
    """Read all stored records with the latest schema, each with its original ``version_no``.

    Defaults apply only to fields missing from the writer schema, so explicit nulls are preserved.
    """
    version_dfs = (
        _read_with_latest_schema(spark, root, version, subject.latest)
        for version in subject.versions
    )
    return reduce(DataFrame.unionByName, version_dfs)


def _read_with_latest_schema(
    spark: SparkSession,
    root: str,
    version: SchemaVersion,
    latest_version: SchemaVersion,
) -> DataFrame:
    path = _folder(root, version)
    schema = build_schema(_RECORD_POSITION_SCHEMA, version.spark_schema)
    path_exists = fs.exists(spark, path)
    df = (
        read_parquet(spark, path, schema) if path_exists else empty_table(spark, schema)
    )
    columns = (
        (F.col(field.name) if field.name in schema.names else field.default_column())
        .cast(field.spark_type)
        .alias(field.name)
        for field in latest_version.fields
    )
    return df.select(
        *RECORD_ID_COLUMNS, F.lit(version.version_no).alias("version_no"), *columns
    )


def _folder(root: str, version: SchemaVersion) -> str:
    return f"{root}/version_no={version.version_no}"
