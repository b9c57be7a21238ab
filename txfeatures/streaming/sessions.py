"""Per-user sessionization in which a late transaction can extend or merge sessions.

Spark's session windows either drop late rows or emit every session in every batch. Instead, the
session table serves as the state, and a batch updates only the sessions of its own users.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType

from txfeatures.functions.clock import MINUTE, floor_div
from txfeatures.operators.records import decode
from txfeatures.schemas import TIMESTAMP_MILLIS, USER, USER_TIME_KEYS, build_schema
from txfeatures.sinks.keyed import KeyedTable
from txfeatures.sources.registry import Subject
from txfeatures.streaming.runner import Run, start_batch_sink
from txfeatures.workspace import cached

SESSION = build_schema(
    user_id=IntegerType(),
    start_millis=LongType(),
    end_millis=LongType(),
    transaction_count=LongType(),
)


def open_session_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, SESSION, [USER, "start_millis"])


def start_sessions(
    records: DataFrame,
    subject: Subject,
    path: str,
    run: Run,
    gap_millis: int = 30 * MINUTE,
) -> StreamingQuery:
    """Maintain the session table at ``path``. A gap longer than ``gap_millis`` ends a session."""
    session_table = open_session_table(records.sparkSession, path)

    def upsert_sessions(batch: DataFrame, label: str) -> None:
        with cached(_preaggregate_sessions(batch, gap_millis)) as incoming:
            existing = session_table.read(
                before=label, among=incoming.select(USER).distinct()
            )
            session_table.upsert(
                _compute_session_changes(existing, incoming, gap_millis),
                label,
                deleted=~F.col("opens"),
            )

    return start_batch_sink(
        decode(records, subject, USER_TIME_KEYS).select(*USER_TIME_KEYS),
        upsert_sessions,
        run,
    )


def _preaggregate_sessions(transactions: DataFrame, gap_millis: int) -> DataFrame:
    """Aggregate by user and gap-sized time bucket, since such transactions always share a session.

    This reduces even the hottest user to one row per bucket.
    """
    buckets = transactions.groupBy(
        USER, floor_div(F.col(TIMESTAMP_MILLIS), gap_millis)
    ).agg(
        F.min(TIMESTAMP_MILLIS).alias("start_millis"),
        F.max(TIMESTAMP_MILLIS).alias("end_millis"),
        F.count("*").alias("transaction_count"),
    )
    return buckets.select(*SESSION.names)


def _compute_session_changes(
    existing: DataFrame, incoming: DataFrame, gap_millis: int
) -> DataFrame:
    """Return new and updated sessions (``opens`` is true) and existing ones merged into them."""
    intervals = incoming.withColumn("is_fresh", F.lit(True)).unionByName(
        existing.withColumn("is_fresh", F.lit(False))
    )
    user_window = Window.partitionBy(USER).orderBy("start_millis", "is_fresh")
    prev_max_end = F.max("end_millis").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        F.try_subtract("start_millis", prev_max_end) > gap_millis, F.lit(True)
    )
    sessionized = intervals.withColumn("opens", is_session_start).withColumn(
        "session",
        F.max(F.when(F.col("opens"), F.col("start_millis"))).over(user_window),
    )
    session_window = Window.partitionBy(USER, "session")
    merged = sessionized.withColumns(
        {
            "end_millis": F.max("end_millis").over(session_window),
            "transaction_count": F.sum("transaction_count").over(session_window),
            "has_grown": F.max("is_fresh").over(session_window),
        }
    )
    is_superseded = ~F.col("is_fresh") & (F.col("start_millis") != F.col("session"))
    return merged.filter((F.col("opens") & F.col("has_grown")) | is_superseded)
