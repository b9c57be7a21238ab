"""Expose the raw topic as a typed SQL view."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.functions.clock import instant, to_utc_ntz_seconds
from txfeatures.operators.records import decode
from txfeatures.schemas import (
    TIMESTAMP_MILLIS,
    RECORD_ID_COLUMNS,
    TRANSACTION_SCHEMA,
    USER_TIME_KEYS,
)
from txfeatures.sources.registry import Subject


def register_transactions(
    records: DataFrame,
    subject: Subject,
    view_name: str,
    watermark_delay: str = "0 seconds",
) -> None:
    """Register the decoded records as the temporary view ``view_name``.

    ``transaction_ts`` is the event time and ``ingestion_ts`` is the UTC ingestion time, to the
    second. Queries with event-time windows drop rows more than ``watermark_delay`` out of order;
    all other queries see every row.
    """
    transactions = decode(records, subject, TRANSACTION_SCHEMA.names).select(
        *RECORD_ID_COLUMNS,
        F.try_validate_utf8(F.col("record_key").cast("string")).alias("record_key"),
        *USER_TIME_KEYS,
        F.col("amount").cast("double").alias("amount"),
        "currency",
        "counterpart_id",
        instant(F.col(TIMESTAMP_MILLIS)).alias("transaction_ts"),
        to_utc_ntz_seconds(F.col("record_ts")).alias("ingestion_ts"),
    )
    transactions.withWatermark(
        "transaction_ts", watermark_delay
    ).createOrReplaceTempView(view_name)
