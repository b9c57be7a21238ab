"""Streaming output tables must not depend on arrival order, micro-batch boundaries or restarts."""

import random

import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparing import assert_matches_sql, run_sql
from tests.making import (
    FACTS_SUBJECT,
    T0,
    TRANSACTIONS_SUBJECT,
    FileStreamSource,
    delete_last_commit,
    collect_sorted_rows,
    encode_transaction,
)
from txfeatures.functions.clock import DAY, MINUTE
from txfeatures.operators.records import decode
from txfeatures.plans import streams, streams_sql
from txfeatures.schemas import ARCHIVE, TRANSACTION_SCHEMA, USER, USER_TIME_KEYS
from txfeatures.streaming import windows
from txfeatures.streaming.latency import open_latency_table, start_latency
from txfeatures.streaming.runner import start_file_sink, await_termination
from txfeatures.streaming.sessions import open_session_table, start_sessions
from txfeatures.streaming.view import register_transactions

TABLES = generate_edge_case_tables(seed=1)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), TABLES)


def split_into_thirds(rows: list) -> list[list]:
    size = len(rows) // 3 + 1
    return [rows[start : start + size] for start in range(0, len(rows), size)]


@pytest.mark.parametrize(
    "define, sql",
    [
        (windows.minute_volume, streams_sql.STREAM_MINUTE_VOLUME),
        (windows.burst_alerts, streams_sql.STREAM_BURST_ALERTS),
    ],
    ids=["volume", "bursts"],
)
def test_window_aggregations_handle_out_of_order_rows(
    spark, tmp_path, run, out, data_dir, define, sql
):
    source = FileStreamSource(spark, tmp_path / "archive", ARCHIVE)
    upserts = define(source.stream)
    rows = TABLES["txn_archive"]
    for batch in split_into_thirds(random.Random(4).sample(rows, len(rows))):
        source.add(batch)
        await_termination(upserts.start(out, run))
        delete_last_commit(run.checkpoint)
    assert_matches_sql(upserts.table(out).read(), sql, data_dir)


@pytest.mark.parametrize("define", [windows.minute_volume, windows.burst_alerts])
def test_closed_window_drops_late_rows(feed, run, out, define):
    upserts = define(
        decode(feed.stream, TRANSACTIONS_SUBJECT, TRANSACTION_SCHEMA.names),
        close_after="1 hour",
    )
    for _ in range(2):
        feed.send_times(*[(1, T0), (1, T0 + DAY)] * 5)
        await_termination(upserts.start(out, run))
    counts = collect_sorted_rows(
        upserts.table(out).read(), upserts.keys[-1], "transaction_count"
    )
    assert {(start > T0, count) for start, count in counts} == {(False, 5), (True, 10)}


def test_sessionization_handles_out_of_order_records(spark, feed, run, out, data_dir):
    for batch in split_into_thirds(TABLES["txn_topic"]):
        feed.add(batch)
        await_termination(start_sessions(feed.stream, TRANSACTIONS_SUBJECT, out, run))
        delete_last_commit(run.checkpoint)
    assert_matches_sql(
        open_session_table(spark, out).read(),
        streams_sql.STREAM_USER_SESSIONS,
        data_dir,
    )


def test_late_record_merges_sessions_at_exact_gap_boundary(spark, feed, run, out):
    for events in ([(1, 0), (1, 20), (1, 31)], [(1, 10)]):
        feed.send_times(*events)
        await_termination(
            start_sessions(feed.stream, TRANSACTIONS_SUBJECT, out, run, gap_millis=10)
        )
    assert collect_sorted_rows(open_session_table(spark, out).read()) == [
        (1, 0, 20, 3),
        (1, 31, 31, 1),
    ]


@pytest.mark.parametrize("order", ["shuffled", "in_step", "opposed"])
def test_latency_matching_is_independent_of_stream_interleaving(
    spark, tmp_path, feed, run, out, data_dir, order
):
    txn_records = TABLES["txn_topic"]
    fact_records = TABLES["history_topic"]
    if order != "shuffled":
        txn_records = sorted(txn_records, key=lambda record: record[5])
        fact_records = sorted(
            fact_records, key=lambda record: record[5], reverse=order == "opposed"
        )
    fact_source = FileStreamSource(spark, tmp_path / "facts")
    decoded_streams = decode(feed.stream, TRANSACTIONS_SUBJECT, USER_TIME_KEYS), decode(
        fact_source.stream, FACTS_SUBJECT, USER_TIME_KEYS
    )
    for txn_batch, fact_batch in zip(
        split_into_thirds(txn_records), split_into_thirds(fact_records), strict=True
    ):
        feed.add(txn_batch)
        fact_source.add(fact_batch)
        await_termination(start_latency(*decoded_streams, out, run))
        delete_last_commit(run.checkpoint)
    latency_df = open_latency_table(spark, out).read()
    assert_matches_sql(latency_df, streams_sql.STREAM_FEATURE_LATENCY, data_dir)


def test_counterpart_sketches_persist_across_restarts(feed, run, out):
    upserts = windows.aggregate_live_counterparts(
        decode(feed.stream, TRANSACTIONS_SUBJECT, [USER, "counterpart_id"])
    )
    for counterparts in (range(6000), range(4000, 10_000)):
        feed.send(
            encode_transaction(2, 0),
            *(encode_transaction(1, 0, counterpart=n) for n in counterparts),
        )
        await_termination(upserts.start(out, run))
    expected = [(1, 12_000, pytest.approx(10_000, rel=0.05)), (2, 2, 1)]
    assert collect_sorted_rows(upserts.table(out).read()) == expected


def test_counterpart_estimates_are_within_tolerance_for_every_user(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    exact_counts = (
        run_sql(streams_sql.EXACT_LIVE_COUNTERPARTS, data_dir).sort_by(USER).to_pylist()
    )
    assert collect_sorted_rows(streams.approx_live_counterparts(spark, data_dir)) == [
        (user, count, pytest.approx(counterpart_count, rel=0.1, abs=2))
        for user, count, counterpart_count in map(dict.values, exact_counts)
    ]


def test_sql_view_supports_event_time_windows(spark, feed, run, out):
    register_transactions(feed.stream, TRANSACTIONS_SUBJECT, "made_view")
    minute_counts_df = spark.sql(
        "SELECT count(*) AS n FROM made_view GROUP BY window(transaction_ts, '1 minute')"
    )
    feed.send_times((1, T0), (2, T0 + 1), (1, T0 + MINUTE))
    await_termination(start_file_sink(minute_counts_df, out, run))
    assert collect_sorted_rows(spark.read.parquet(out)) == [(2,)]
