from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from tests.making import make_archive_df, dying_at_move, make_df, collect_sorted_rows
from txfeatures.features.counts import with_running_counts
from txfeatures.functions.clock import day_start_millis
from txfeatures.jobs import backfill
from txfeatures.schemas import COUNT, HISTORY_SCHEMA, USER_TIME_KEYS
from txfeatures.sinks.folders import FileLayout
from txfeatures.sinks.history import BACKFILL, REPLAY, STREAM, History


def december_day_start(day: int) -> int:
    return day_start_millis(date(2024, 12, day))


@pytest.fixture
def table(spark, out):
    return History(spark, out, FileLayout("day"))


def read_facts(table) -> list[tuple]:
    return collect_sorted_rows(table.read(), *HISTORY_SCHEMA.names, "origin")


@pytest.mark.parametrize(
    "depth, folder",
    [
        ("day", "dt=2024-12-20"),
        ("hour", "dt=2024-12-20/hh=10"),
        ("minute", "dt=2024-12-20/hh=10/mm=10"),
    ],
)
def test_backfill_matches_archive_partitions_and_overwrites_only_previous_backfill(
    spark, out, depth, folder
):
    history = History(spark, out, FileLayout(depth))
    history.append(
        make_df(spark, [(1, 5, 99), (1, 6, 100), (1, 6, 100)], HISTORY_SCHEMA),
        "streamed",
    )
    streamed_files = sorted(Path(out, STREAM).rglob("*"))
    backfill.backfill_all(make_archive_df(spark, [(9, 9, "2020-01-01/00/00")]), history)

    rows = [(1, 5, "2024-12-20/10/10"), (1, 5, "x/y/z"), (1, 0, "2024-12-21/05/07")]
    archive_df = make_archive_df(spark, rows)
    for _ in range(2):
        assert backfill.backfill_all(archive_df, history) == (3, 3)
        assert collect_sorted_rows(history.backfilled()) == [
            (1, 0, 1, "2024-12-21/05/07"),
            (1, 5, 3, "2024-12-20/10/10"),
            (1, 5, 3, "unknown"),
        ]
    assert list(Path(out, BACKFILL, "a", folder).glob("*.snappy.parquet"))
    assert sorted(Path(out, STREAM).rglob("*")) == streamed_files
    expected = (
        [(1, 0, 1, BACKFILL)] + [(1, 5, 3, BACKFILL)] * 2 + [(1, 6, 100, STREAM)] * 2
    )
    assert read_facts(history) == expected


def test_failed_write_leaves_history_unchanged(spark, table):
    table.take_in(
        make_df(spark, [(1, 5, 99), (1, 6, 100), (1, 6, 100)], HISTORY_SCHEMA)
    )
    backfill.merge_backfill(make_archive_df(spark, [(2, 7)]), table)
    facts_before = read_facts(table)

    failing_df = (
        make_df(spark, [(1, 5, 1)], HISTORY_SCHEMA)
        .repartition(2)
        .withColumn(COUNT, F.expr("1 div 0"))
    )
    with pytest.raises(ArithmeticException):
        table.merge(failing_df)
    with pytest.raises(ZeroDivisionError):
        table.replace_backfill(table.backfilled().limit(0), lambda df: 1 / df.count())
    with dying_at_move():
        table.replace_days(
            make_df(spark, [(1, 5, 1)], HISTORY_SCHEMA),
            date(1970, 1, 1),
            date(1970, 1, 1),
        )
    assert read_facts(table) == facts_before

    for _ in range(2):
        backfill.merge_backfill(make_archive_df(spark, [(1, 5)] * 3), table)
        assert read_facts(table) == [(1, 5, 3, BACKFILL)] * 3 + facts_before[1:]


def test_replay_batches_accumulate_and_later_replay_replaces_them(spark, table):
    for batch_label in ("first.0", "first.1", "first.1"):
        table.correct(make_df(spark, [(1, 5, 2)], HISTORY_SCHEMA), batch_label, REPLAY)
    assert read_facts(table) == [(1, 5, 2, REPLAY)] * 2
    table.correct(make_df(spark, [(1, 5, 1)], HISTORY_SCHEMA), "second.0", REPLAY)
    assert read_facts(table) == [(1, 5, 1, REPLAY)]


def test_range_backfill_counts_earlier_days_and_clears_partitions_without_source_rows(
    spark, table, out
):
    table.take_in(
        make_df(
            spark,
            [(1, december_day_start(day), 99) for day in (27, 28, 29, 30)],
            HISTORY_SCHEMA,
        )
    )
    table.correct(make_df(spark, [(2, december_day_start(29), 1)], HISTORY_SCHEMA))
    out_of_range_files = sorted(Path(out).rglob("dt=2024-12-[23][70]/*"))
    timestamps = [
        0,
        december_day_start(28) - 1,
        december_day_start(28),
        december_day_start(29) - 1,
        december_day_start(30),
    ]
    archive_df = make_archive_df(spark, [(1, millis) for millis in timestamps])
    for _ in range(2):
        backfill.backfill_days(
            archive_df, table, date(2024, 12, 28), date(2024, 12, 29)
        )
        assert read_facts(table) == [
            (1, december_day_start(27), 99, STREAM),
            (1, december_day_start(28), 3, BACKFILL),
            (1, december_day_start(29) - 1, 4, BACKFILL),
            (1, december_day_start(30), 99, STREAM),
        ]
    assert sorted(Path(out).rglob("dt=2024-12-[23][70]/*")) == out_of_range_files != []
    table.append(
        make_df(spark, [(3, december_day_start(28), 1)], HISTORY_SCHEMA), "later"
    )
    assert read_facts(table)[-1] == (3, december_day_start(28), 1, STREAM)
    with pytest.raises(ValueError, match="lies before"):
        backfill.backfill_days(
            archive_df, table, date(2024, 12, 29), date(2024, 12, 28)
        )


def test_incremental_backfill_writes_only_changes_and_matches_full_backfill(
    spark, table, out
):
    old_bucket = "2024-12-30/00/00"
    new_bucket = "2024-12-31/00/00"
    existing_rows = [
        (user_id, december_day_start(day), old_bucket)
        for user_id in (1, 2, 3)
        for day in (10, 20, 20, 30)
    ]
    new_rows = [
        (1, december_day_start(15), new_bucket),
        (2, december_day_start(30), new_bucket),
        (2, december_day_start(31), new_bucket),
        (4, 0, new_bucket),
    ]
    archive_df = make_archive_df(spark, existing_rows + new_rows)
    backfill.merge_backfill(make_archive_df(spark, existing_rows), table)
    for _ in range(2):
        files_before = set(Path(out).rglob("*.parquet"))
        changes_df = backfill.backfill_new_day(archive_df, table, date(2024, 12, 31))
        files_after = set(Path(out).rglob("*.parquet"))
        # Six (user, timestamp) keys change, and two of them have two rows each.
        assert (
            files_before < files_after
            and sum(
                pq.read_metadata(path).num_rows for path in files_after - files_before
            )
            == 8
        )
        assert collect_sorted_rows(changes_df) == [
            (1, december_day_start(15), None, 2),
            (1, december_day_start(20), 3, 4),
            (1, december_day_start(30), 4, 5),
            (2, december_day_start(30), 4, 5),
            (2, december_day_start(31), None, 6),
            (4, 0, None, 1),
        ]
        expected_df = with_running_counts(archive_df.select(*USER_TIME_KEYS))
        assert collect_sorted_rows(
            table.read(), *HISTORY_SCHEMA.names
        ) == collect_sorted_rows(expected_df)
