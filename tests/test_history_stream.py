import math
import random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.making import (
    FACTS_SUBJECT,
    REGISTRY_ROWS,
    TRANSACTIONS_SUBJECT,
    make_archive_df,
    encode_length_prefixed,
    make_df,
    delete_last_commit,
    collect_sorted_rows,
    encode_transaction,
)
from txfeatures.features.counts import with_running_counts
from txfeatures.functions.clock import MINUTE
from txfeatures.operators.records import decode
from txfeatures.schemas import HISTORY_SCHEMA, REGISTRY_ENTRY_SCHEMA, USER_TIME_KEYS
from txfeatures.sinks import keyed
from txfeatures.sinks.commits import CommitLog
from txfeatures.sinks.history import History
from txfeatures.sinks.store import TableStore
from txfeatures.sources.archive import read_archive
from txfeatures.sources.registry import open_live_subject
from txfeatures.sources.topics import FolderTopic
from txfeatures.streaming.consumers import Consumers
from txfeatures.streaming.history import (
    LATE_RECORD,
    make_topic_sink,
    replay_archive,
    start_history,
)
from txfeatures.streaming.runner import Run, process_all_available, await_termination
from txfeatures.streaming.seed import Seed

BATCHES = [
    [(1, 2000), (1, 1000), (1, 2000), (2, 3000)],
    [(1, 2500), (2, 3000), (1, 5000)],
    [(1, 1500), (2, 4000), (2, 6000)],
]


@pytest.fixture
def history(spark, out):
    return History(spark, f"{out}/history")


@pytest.fixture
def play(feed, run, history):
    """Return a runner that simulates a crash before each commit, so the next run retries it."""

    def run_batches(batches, **settings):
        for events in batches:
            feed.send_times(*events)
            await_termination(
                start_history(
                    feed.stream, TRANSACTIONS_SUBJECT, history.append, run, **settings
                )
            )
            delete_last_commit(run.checkpoint)
        return collect_sorted_rows(history.streamed())

    return run_batches


def test_rows_at_or_before_watermark_go_to_late_output(spark, play, out):
    late_log = CommitLog(spark, f"{out}/late", LATE_RECORD)
    facts = play(BATCHES, late=late_log.append)
    assert facts[:4] == [(1, 1000, 1), (1, 2000, 3), (1, 2000, 3), (1, 5000, 4)]
    assert facts[4:] == [(2, 3000, 1), (2, 6000, 2)]
    assert collect_sorted_rows(late_log.read(), *USER_TIME_KEYS, "behind_millis") == [
        (1, 1500, 3500),
        (1, 2500, 500),
        (2, 3000, 0),
        (2, 4000, 1000),
    ]


def test_watermark_emits_buffered_rows_even_for_inactive_users(play):
    facts = play(BATCHES, delay_millis=2000)
    assert facts[:4] == [(1, 1000, 1), (1, 2000, 3), (1, 2000, 3), (1, 2500, 4)]
    assert facts[4:] == [(2, 3000, 2), (2, 3000, 2), (2, 4000, 3)]
    updated_facts = play([[(3, 8000)]], delay_millis=2000)
    assert updated_facts == sorted([*facts, (1, 5000, 5), (2, 6000, 4)])


def brute_force_history(batches, delay: int, seed_users: list[int]) -> list[tuple]:
    """Compute the expected history. ``seed_users`` has one user ID per prior transaction."""
    accepted, watermark = [], -math.inf
    for events in batches:
        accepted += [(user, ts) for user, ts in events if ts > watermark]
        watermark = max([watermark, *(ts - delay for _, ts in events)])
    return sorted(
        (
            user,
            ts,
            seed_users.count(user) + sum(u == user and t <= ts for u, t in accepted),
        )
        for user, ts in accepted
        if ts <= watermark
    )


def test_history_matches_brute_force_with_hot_key_and_restarts(
    spark, feed, run, history, small_hot_keys, monkeypatch
):
    monkeypatch.setattr(keyed, "FULL_COPY_EVERY", 2)
    rng = random.Random(7)
    users = [1, 1, 1, 1, 2, 3, 4, 5, 6]
    delay = 7 * MINUTE
    batches = [
        [
            (rng.choice(users), (4 * step + rng.randint(1, 14)) * MINUTE)
            for _ in range(size)
        ]
        for step, size in enumerate([30, 1, 30, 0, 30, 4, 30])
    ]
    seed = Seed(make_archive_df(spark, [(user, 0) for user in users]), cutoff_millis=0)
    periodic_run = Run(run.checkpoint, every="100 milliseconds")
    for batch_group in (batches[:4], batches[4:]):
        query = start_history(
            feed.stream, TRANSACTIONS_SUBJECT, history.append, periodic_run, delay, seed
        )
        try:
            for events in batch_group:
                feed.send_times(*events)
                process_all_available(query)
        finally:
            query.stop()
        delete_last_commit(run.checkpoint)
    assert collect_sorted_rows(history.streamed()) == brute_force_history(
        batches, delay, users
    )


def test_removing_watermark_delay_flushes_buffered_rows(play):
    assert play([[(1, 1000)]], delay_millis=2000) == []
    assert play([[(1, 1001)], [(1, 1002)]]) == [
        (1, 1000, 1),
        (1, 1001, 2),
        (1, 1002, 3),
    ]


def test_no_rows_are_late_before_first_transaction(play):
    assert play([[], [(1, -5), (1, 0)]]) == [(1, -5, 1), (1, 0, 2)]


def test_seed_is_applied_once_without_double_counting_overlap(spark, play):
    seed = Seed(
        make_archive_df(spark, [(1, 90), (1, 100), (1, 101)]), cutoff_millis=100
    )
    facts = play([[(1, 100), (1, 101)], [(1, 102), (2, 102)]], seed=seed)
    assert facts == [(1, 101, 3), (1, 102, 4), (2, 102, 1)]
    with pytest.raises(ValueError, match="cutoff 100, not None"):
        play([[(1, 103)]])


def test_replay_resumes_after_failure_without_duplicates(spark, run, out):
    archive_df = make_archive_df(
        spark, [(i % 3, i * 7919 % 40 - 5) for i in range(120)]
    )
    topic = FolderTopic(spark, out, "made")
    labels = []

    def publish_and_fail_once(batch_df, label):
        make_topic_sink(topic, FACTS_SUBJECT)(batch_df, label)
        labels.append(label)
        assert len(labels) != 2, "stopped on purpose"

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        replay_archive(archive_df, publish_and_fail_once, run.checkpoint, batch_rows=40)
    assert 0 < topic.read().count() < 120
    for _ in range(2):
        replay_archive(archive_df, publish_and_fail_once, run.checkpoint, batch_rows=40)
    published_df = decode(topic.read(), FACTS_SUBJECT, HISTORY_SCHEMA.names)
    assert collect_sorted_rows(
        published_df, *HISTORY_SCHEMA.names
    ) == collect_sorted_rows(with_running_counts(archive_df), *HISTORY_SCHEMA.names)
    assert collect_sorted_rows(published_df.select("record_key").distinct()) == [
        (b"0",),
        (b"1",),
        (b"2",),
    ]


@pytest.mark.parametrize("batch_rows, batches", [(6, 1), (5, 2)])
def test_replay_computes_split_points_only_for_multiple_batches(
    spark, run, batch_rows, batches
):
    archive_df = make_archive_df(spark, [(1, ts) for ts in range(6)])
    captured_batches = []

    def capture_batch(batch_df, label):
        captured_batches.append(collect_sorted_rows(batch_df))

    with patch.object(
        archive_df, "approxQuantile", wraps=archive_df.approxQuantile
    ) as quantile_spy:
        replay_archive(archive_df, capture_batch, run.checkpoint, batch_rows)
    assert quantile_spy.called == (batches > 1)
    assert len(captured_batches) == batches
    assert sum(captured_batches, []) == [(1, ts, ts + 1) for ts in range(6)]


@pytest.mark.parametrize(
    "facts", [[], [(None, 5, 1), (1, None, 1), (1, 5, 3), (1, 5, 3)]]
)
def test_replay_handles_empty_archive_nulls_and_duplicates(spark, run, history, facts):
    archive_df = make_archive_df(spark, [(user, ts) for user, ts, _ in facts])
    for _ in range(2):
        replay_archive(archive_df, history.append, run.checkpoint)
        assert collect_sorted_rows(history.streamed()) == facts


def test_restarted_consumer_catches_up_while_others_keep_running(
    spark, feed, run, history, out
):
    store = TableStore(spark, f"{out}/store")
    archive_path = f"{out}/archive"

    def process_and_read_counts(consumers, *names):
        for name in names:
            consumers.queries[name].processAllAvailable()
        live_count = store.read().first().store_value
        return (
            read_archive(spark, archive_path).count(),
            history.streamed().count(),
            live_count,
        )

    periodic_run = Run(run.checkpoint, every="100 milliseconds")
    with Consumers(
        feed.stream, TRANSACTIONS_SUBJECT, archive_path, history, store, periodic_run
    ) as consumers:
        other_queries = consumers.start()[:2]
        feed.send_times((1, 10), (1, 20))
        assert process_and_read_counts(consumers, "archive", "history", "live") == (
            2,
            2,
            "2",
        )
        consumers.stop("live")
        feed.send_times((1, 15), (1, 30))
        assert process_and_read_counts(consumers, "archive", "history") == (4, 3, "2")
        assert consumers.start()[:2] == other_queries
        assert process_and_read_counts(consumers, "live") == (4, 3, "4")
    assert not any(query.isActive for query in consumers.queries.values())


def test_running_consumers_pick_up_new_schema_version(spark, feed, run, history, out):
    registry = CommitLog(spark, f"{out}/registry", REGISTRY_ENTRY_SCHEMA)
    registry.append(make_df(spark, REGISTRY_ROWS[:1], REGISTRY_ENTRY_SCHEMA), "first")
    subject = open_live_subject(spark, registry.root, "transactions")
    store = TableStore(spark, f"{out}/store")
    archive_path = f"{out}/archive"
    periodic_run = Run(run.checkpoint, every="100 milliseconds")
    with Consumers(
        feed.stream, subject, archive_path, history, store, periodic_run
    ) as consumers:
        feed.send_times((1, 10))
        process_all_available(*consumers.start())
        registry.append(
            make_df(spark, REGISTRY_ROWS[2:3], REGISTRY_ENTRY_SCHEMA), "second"
        )
        feed.send(
            encode_transaction(1, 20, schema_id=3) + encode_length_prefixed("web"),
            encode_transaction(1, 30, schema_id=9),
        )
        process_all_available(*consumers.queries.values())
    assert collect_sorted_rows(store.read()) == [("1", "2")]
    assert collect_sorted_rows(history.streamed()) == [(1, 10, 1), (1, 20, 2)]
    assert collect_sorted_rows(
        spark.read.parquet(archive_path, mergeSchema=True), "channel"
    ) == [(None,), ("web",)]
