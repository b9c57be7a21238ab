from tests.making import (
    T0,
    TRANSACTIONS_SUBJECT,
    make_archive_df,
    make_df,
    delete_last_commit,
    collect_sorted_rows,
)
from txfeatures.models.fraud import FraudModel
from txfeatures.schemas import STORE_ENTRY_SCHEMA
from txfeatures.sinks.commits import CommitLog
from txfeatures.sinks.store import TableStore
from txfeatures.sources.topics import FolderTopic
from txfeatures.streaming.live import start_changelog, start_counts, start_store_sink
from txfeatures.streaming.runner import await_termination
from txfeatures.streaming.seed import Seed
from txfeatures.streaming.serving import SCORED, SERVED, start_lookup, start_scoring


def test_changelog_has_no_duplicates_after_batch_retries(spark, feed, run, out):
    changelog = FolderTopic(spark, out, "made")
    for events in ([(7, 9), (7, 9), (8, 9)], [(7, 1)], [(8, 10)]):
        feed.send_times(*events)
        await_termination(
            start_changelog(feed.stream, TRANSACTIONS_SUBJECT, changelog, run)
        )
        delete_last_commit(run.checkpoint)
    entries = collect_sorted_rows(
        changelog.read(), "record_key", "record_offset", "record_value"
    )
    expected = [(b"7", b"2"), (b"7", b"3"), (b"8", b"1"), (b"8", b"2")]
    assert [entry[::2] for entry in entries] == expected


def test_store_applies_highest_offset_regardless_of_arrival_order(
    spark, feed, run, out
):
    store = TableStore(spark, out)
    store.load(
        make_df(
            spark, [("kept", "1"), ("gone", "1"), ("back", "1")], STORE_ENTRY_SCHEMA
        )
    )
    batches = [
        [
            (b"7", b"new", 0, 9),
            (b"tie", b"high", 2, 5),
            (b"gone", None, 0, 8),
            (b"back", None, 0, 1),
        ],
        [
            (b"7", None, 1, 3),
            (b"tie", b"low", 1, 5),
            (b"gone", b"2", 1, 4),
            (b"back", b"2", 0, 10),
        ],
        [(None, b"5", 0, 11)],
    ]
    for entries in batches:
        feed.add(
            [
                (key, value, "made", *partition_offset, T0)
                for key, value, *partition_offset in entries
            ]
        )
        await_termination(start_store_sink(feed.stream, store, run))
        delete_last_commit(run.checkpoint)
    assert collect_sorted_rows(store.read()) == [
        ("7", "new"),
        ("back", "2"),
        ("kept", "1"),
        ("tie", "high"),
    ]


def test_counts_can_be_reseeded_into_same_store_after_state_loss(spark, feed, run, out):
    store = TableStore(spark, out)
    feed.send_times((1, 100), (1, 101))
    await_termination(
        start_counts(feed.stream, TRANSACTIONS_SUBJECT, store, run.part("lost"))
    )
    assert collect_sorted_rows(store.read()) == [("1", "2")]

    seed = Seed(
        make_archive_df(spark, [(1, 5), (1, 6), (1, 100), (1, 101), (2, 5)]),
        cutoff_millis=100,
    )
    for expected in ("4", "5"):
        await_termination(
            start_counts(
                feed.stream, TRANSACTIONS_SUBJECT, store, run.part("seeded"), seed
            )
        )
        assert collect_sorted_rows(store.read()) == [("1", expected)]
        feed.send_times((1, 102))


def test_lookup_reads_current_store_state_for_each_batch(spark, feed, run, out):
    store = TableStore(spark, f"{out}/store")
    served_log = CommitLog(spark, f"{out}/served", SERVED)
    for value in (None, "5", "five"):
        store.apply(
            make_df(spark, [("7", value), ("07", "1")], STORE_ENTRY_SCHEMA), str(value)
        )
        feed.send_times((7, 1))
        await_termination(
            start_lookup(
                feed.stream, TRANSACTIONS_SUBJECT, store, served_log.append, run
            )
        )
    assert [row[3:] for row in collect_sorted_rows(served_log.read())] == [
        (0, False),
        (5, True),
        (0, False),
    ]


def test_scoring_restart_preserves_counts_without_duplicate_scores(
    spark, feed, run, out
):
    seed = Seed(make_archive_df(spark, [(1, 5)]), 100)
    score_log = CommitLog(spark, out, SCORED)
    model = FraudModel(intercept=0.0, count_weight=1.0, is_fitted=True)
    for events in ([(1, 101), (1, 102), (2, 50)], [(1, 103)], [(1, 104)]):
        feed.send_times(*events)
        await_termination(
            start_scoring(
                feed.stream, TRANSACTIONS_SUBJECT, model, seed, score_log.append, run
            )
        )
        delete_last_commit(run.checkpoint)
    actual = [
        (count, round(score, 9))
        for *_, count, score in collect_sorted_rows(score_log.read())
    ]
    assert actual == [
        (count, round((count + 1) / (count + 2), 9)) for count in (3, 3, 0, 4, 5)
    ]
