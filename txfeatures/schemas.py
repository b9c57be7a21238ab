"""Explicit schemas and shared column names. Schemas are never inferred from files."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

USER = "user_id"
TIMESTAMP_MILLIS = "transaction_timestamp_millis"
COUNT = "total_transactions_count"

# Transactions have no ID, so history facts are keyed by user and timestamp.
USER_TIME_KEYS = (USER, TIMESTAMP_MILLIS)
RECORD_ID_COLUMNS = ("partition_id", "record_offset")

TRANSACTIONS_TOPIC = "transactions"
HISTORY_TOPIC = "ml-features-historical"
LIVE_TOPIC = "ml-features-live"


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base in base_schemas for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTION_SCHEMA = build_schema(
    user_id=IntegerType(),
    transaction_timestamp_millis=LongType(),
    amount=FloatType(),
    currency=StringType(),
    counterpart_id=IntegerType(),
)
ARCHIVE = build_schema(TRANSACTION_SCHEMA, source_file=StringType())

HISTORY_SCHEMA = build_schema(
    user_id=IntegerType(),
    transaction_timestamp_millis=LongType(),
    total_transactions_count=LongType(),
)
USER_COUNT_SCHEMA = build_schema(
    user_id=IntegerType(), total_transactions_count=LongType()
)

RECORD_SCHEMA = build_schema(
    record_key=BinaryType(),
    record_value=BinaryType(),
    topic_name=StringType(),
    partition_id=IntegerType(),
    record_offset=LongType(),
    record_ts=TimestampType(),
)

SUBMISSION_SCHEMA = build_schema(
    submission_id=LongType(),
    user_id=StringType(),
    occurred_at=TimestampType(),
    amount=DoubleType(),
    currency=StringType(),
    counterpart_id=StringType(),
)

STORE_ENTRY_SCHEMA = build_schema(store_key=StringType(), store_value=StringType())

SCORE_REQUEST_SCHEMA = build_schema(
    request_id=LongType(),
    user_id=IntegerType(),
    request_timestamp_millis=LongType(),
    amount=FloatType(),
    is_fraud=IntegerType(),
)

REGISTRY_ENTRY_SCHEMA = build_schema(
    schema_id=LongType(),
    subject_name=StringType(),
    version_no=IntegerType(),
    schema_json=StringType(),
)

CONSUMER_OFFSET = build_schema(
    group_name=StringType(), partition_id=IntegerType(), next_offset=LongType()
)
