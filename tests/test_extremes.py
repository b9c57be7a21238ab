"""Tests that synthetic timestamps and counts at the int64 limits do not fail a job."""

import pytest

from tests.making import make_archive_df, make_df, collect_sorted_rows
from txfeatures.audits.counts import find_count_resets, reconcile_history
from txfeatures.features.activity import compute_trailing_counts
from txfeatures.features.counts import build_count_intervals
from txfeatures.functions.clock import DAY, HOUR
from txfeatures.reports.daily import build_feature_snapshots
from txfeatures.schemas import HISTORY_SCHEMA, TIMESTAMP_MILLIS
from txfeatures.streaming import windows

LEAST, GREATEST = -(2**63), 2**63 - 1


@pytest.fixture(params=["ordinary", "hot"])
def archive(request, spark):
    if request.param == "hot":
        request.getfixturevalue("small_hot_keys")
    return make_archive_df(spark, [(1, ts) for ts in (LEAST, LEAST, 5, 6, GREATEST)])


def test_trailing_counts_handle_min_and_max_timestamps(archive):
    assert collect_sorted_rows(
        compute_trailing_counts(archive),
        TIMESTAMP_MILLIS,
        "count_7d",
        "millis_since_previous",
    ) == [
        *[(LEAST, 2, None)] * 2,
        (5, 1, None),
        (6, 2, 1),
        (GREATEST, 1, GREATEST - 6),
    ]


def test_trailing_counts_distinguish_timestamps_near_minimum(spark, archive):
    extended_df = archive.union(
        make_archive_df(spark, [(1, LEAST + 1), (1, LEAST + HOUR)])
    )
    counts = collect_sorted_rows(
        compute_trailing_counts(extended_df), TIMESTAMP_MILLIS, "count_1h", "count_7d"
    )
    assert counts[:4] == [*[(LEAST, 2, 2)] * 2, (LEAST + 1, 3, 3), (LEAST + HOUR, 2, 4)]


def test_snapshots_handle_large_date_range(spark):
    df = spark.range(150_000).selectExpr(
        "1 AS user_id", f"id * {DAY} AS {TIMESTAMP_MILLIS}"
    )
    totals_df = build_feature_snapshots(df).selectExpr(
        "count(*)", "max(total_transactions_count)"
    )
    assert collect_sorted_rows(totals_df) == [(150_000, 150_000)]


def test_intervals_span_full_timestamp_range(archive):
    expected = [
        (1, LEAST, 5, 2),
        (1, 5, 6, 3),
        (1, 6, GREATEST, 4),
        (1, GREATEST, None, 5),
    ]
    assert collect_sorted_rows(build_count_intervals(archive)) == expected


@pytest.mark.parametrize("user", [1, None])
@pytest.mark.parametrize("hot", [False, True])
def test_null_timestamps_are_counted_before_all_intervals(request, spark, hot, user):
    def collect_intervals(*timestamps):
        df = spark.createDataFrame(
            [(user, ts) for ts in timestamps], f"user_id int, {TIMESTAMP_MILLIS} long"
        )
        return sorted(
            map(tuple, build_count_intervals(df).collect()), key=lambda row: row[-1]
        )

    if hot:
        request.getfixturevalue("small_hot_keys")
    assert collect_intervals(None, None, 5, DAY) == [
        (user, 5, DAY, 3),
        (user, DAY, None, 4),
    ]
    assert collect_intervals(None, None) == [(user, None, None, 2)]


def test_audits_report_extreme_negative_stored_count(spark):
    history_df = make_df(spark, [(1, LEAST, 1), (1, 5, LEAST)], HISTORY_SCHEMA)
    assert collect_sorted_rows(find_count_resets(history_df)) == [
        (1, 5, LEAST, LEAST, 1)
    ]
    report_df = reconcile_history(
        make_archive_df(spark, [(1, LEAST), (1, 5)]), history_df
    )
    assert collect_sorted_rows(report_df, "status", "pair_count") == [
        ("ok", 1),
        ("wrong_count", 1),
    ]


@pytest.mark.parametrize(
    "define, per_time", [(windows.minute_volume, 1), (windows.burst_alerts, 4)]
)
def test_window_start_is_null_on_underflow(spark, define, per_time):
    upserts = define(make_archive_df(spark, [(1, LEAST), (1, 0), (1, GREATEST)] * 5))
    actual = collect_sorted_rows(upserts.rows, upserts.keys[-1], "transaction_count")
    assert [count for _, count in actual] == [5] * 3 * per_time
    assert [start for start, _ in actual].count(None) == per_time
