"""Online serving: feature lookup and model scoring for incoming transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType

from txfeatures.functions.values import served_count
from txfeatures.models.fraud import FraudModel
from txfeatures.operators.records import decode
from txfeatures.operators.skew import find_hot_keys, lookup_join
from txfeatures.schemas import (
    COUNT,
    RECORD_ID_COLUMNS,
    USER,
    USER_TIME_KEYS,
    build_schema,
)
from txfeatures.sinks.store import Store
from txfeatures.sources.registry import Subject
from txfeatures.streaming.live import compute_live_counts
from txfeatures.streaming.runner import BatchSink, Run, start_batch_sink
from txfeatures.streaming.seed import Seed
from txfeatures.workspace import cached

_RECORD_USER = build_schema(
    partition_id=IntegerType(), record_offset=LongType(), user_id=IntegerType()
)
SERVED = build_schema(_RECORD_USER, served_count=LongType(), is_found=BooleanType())
SCORED = build_schema(_RECORD_USER, live_count=LongType(), score=DoubleType())


def start_lookup(
    records: DataFrame, subject: Subject, store: Store, sink: BatchSink, run: Run
) -> StreamingQuery:
    """Enrich each transaction with its user's stored count, or 0 if missing or unparseable."""

    def enrich_batch(batch: DataFrame, label: str) -> None:
        count = served_count(F.col("store_value"))
        served_columns = {
            "served_count": F.zeroifnull(count),
            "is_found": count.isNotNull(),
        }
        with cached(batch):
            sink(
                store.look_up(batch).withColumns(served_columns).select(*SERVED.names),
                label,
            )

    key = F.col(USER).cast("string").alias("store_key")
    return start_batch_sink(
        decode(records, subject, [USER]).select(*RECORD_ID_COLUMNS, USER, key),
        enrich_batch,
        run,
    )


def start_scoring(
    records: DataFrame,
    subject: Subject,
    model: FraudModel,
    seed: Seed,
    sink: BatchSink,
    run: Run,
) -> StreamingQuery:
    """Score each transaction from its amount and its user's live count at the end of its batch.

    The score is null if the amount is not finite or the model was not trained on both classes.
    """
    transactions = decode(records, subject, [*USER_TIME_KEYS, "amount"])
    score = F.when(F.lit(model.is_fitted), model.score(F.col(COUNT), F.col("amount")))

    def score_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            batch_transactions = batch.filter(F.isnull(COUNT)).drop(COUNT)
            counts = batch.filter(F.isnotnull(COUNT)).select(USER, COUNT)
            hot_keys = find_hot_keys(batch_transactions, [USER], batch.count())
            scored = lookup_join(
                batch_transactions, counts, [USER], hot=hot_keys
            ).withColumn("score", score)
            sink(
                scored.withColumnRenamed(COUNT, "live_count").select(*SCORED.names),
                label,
            )

    # A stream cannot be joined to its own aggregate, so union them and join in the batch sink.
    combined = transactions.select(*RECORD_ID_COLUMNS, USER, "amount").unionByName(
        compute_live_counts(transactions, run, seed).select(USER, COUNT),
        allowMissingColumns=True,
    )
    return start_batch_sink(combined, score_batch, run, "update")
