"""Additional tables maintained by streaming queries."""

from pyspark.sql import DataFrame, SparkSession

from txfeatures.operators.records import decode
from txfeatures.schemas import HISTORY_TOPIC, USER, USER_TIME_KEYS
from txfeatures.sources.tables import Tables
from txfeatures.streaming import windows
from txfeatures.streaming.latency import open_latency_table, start_latency
from txfeatures.streaming.runner import Run, await_termination
from txfeatures.streaming.sessions import open_session_table, start_sessions
from txfeatures.workspace import get_job_folder


def stream_minute_volume(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Stream the archive into counts of transactions, debits and credits per minute."""
    tables = Tables(spark, data_dir)
    output_dir = get_job_folder(spark, root, "stream_minute_volume")
    return _read_final_state(
        windows.minute_volume(tables.stream("txn_archive")), output_dir
    )


def stream_burst_alerts(
    spark: SparkSession, data_dir: str, min_transactions: int = 5, root: str = ""
) -> DataFrame:
    """Stream the archive into per-user alerts for transaction bursts in a one-hour sliding window."""
    tables = Tables(spark, data_dir)
    output_dir = get_job_folder(spark, root, "stream_burst_alerts")
    return _read_final_state(
        windows.burst_alerts(tables.stream("txn_archive"), min_transactions), output_dir
    )


def approx_live_counterparts(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Stream the transactions topic into an approximate distinct counterpart count per user."""
    tables = Tables(spark, data_dir)
    output_dir = get_job_folder(spark, root, "approx_live_counterparts")
    transactions = decode(
        tables.stream("txn_topic"), tables.subject(), [USER, "counterpart_id"]
    )
    return _read_final_state(
        windows.aggregate_live_counterparts(transactions), output_dir
    )


def _read_final_state(aggregate: windows.KeyedAggregate, output_dir: str) -> DataFrame:
    await_termination(
        aggregate.start(f"{output_dir}/table", Run(f"{output_dir}/checkpoint"))
    )
    return aggregate.table(f"{output_dir}/table").read()


def stream_user_sessions(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Stream the transactions topic and sessionize each user's activity."""
    tables = Tables(spark, data_dir)
    output_dir = get_job_folder(spark, root, "stream_user_sessions")
    path = f"{output_dir}/sessions"
    run = Run(f"{output_dir}/checkpoint")
    await_termination(
        start_sessions(tables.stream("txn_topic"), tables.subject(), path, run)
    )
    return open_session_table(spark, path).read()


def stream_feature_latency(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Measure feature latency with a stream-stream join of the transactions and history topics."""
    tables = Tables(spark, data_dir)
    output_dir = get_job_folder(spark, root, "stream_feature_latency")
    transactions = decode(tables.stream("txn_topic"), tables.subject(), USER_TIME_KEYS)
    facts = decode(
        tables.stream("history_topic"), tables.subject(HISTORY_TOPIC), USER_TIME_KEYS
    )
    await_termination(
        start_latency(
            transactions,
            facts,
            f"{output_dir}/latency",
            Run(f"{output_dir}/checkpoint"),
        )
    )
    return open_latency_table(spark, f"{output_dir}/latency").read()
