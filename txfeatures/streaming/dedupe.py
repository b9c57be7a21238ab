"""Streaming deduplication of resent transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txfeatures.functions.values import canonicalize_amount
from txfeatures.operators.records import decode
from txfeatures.schemas import TRANSACTION_SCHEMA, USER_TIME_KEYS
from txfeatures.sinks.commits import CommitLog
from txfeatures.sources.registry import Subject
from txfeatures.streaming.runner import Run, start_batch_sink


def start_dedupe(
    records: DataFrame, subject: Subject, path: str, run: Run
) -> StreamingQuery:
    """Deduplicate transactions on all five fields and append them to ``path``.

    State is never evicted, so duplicates are detected however late they arrive. Unlike
    ``dropDuplicates``, the stateful aggregation combines bursts of duplicates before the shuffle.
    A transaction is new if its first-seen batch is also its last-seen batch.
    """
    # The batch timestamp is checkpointed, so it identifies the batch even across retries.
    decoded_df = decode(records, subject, TRANSACTION_SCHEMA.names).withColumn(
        "batch", F.current_timestamp()
    )
    amount = canonicalize_amount(F.col("amount"))
    deduped_df = decoded_df.groupBy(
        *USER_TIME_KEYS, amount, "currency", "counterpart_id"
    ).agg(
        F.first("amount").alias("amount"),
        (F.min("batch") == F.max("batch")).alias("is_new"),
    )
    commit_log = CommitLog(records.sparkSession, path, TRANSACTION_SCHEMA)
    return start_batch_sink(
        deduped_df.filter("is_new").select(*TRANSACTION_SCHEMA.names),
        commit_log.append,
        run,
        "update",
    )
