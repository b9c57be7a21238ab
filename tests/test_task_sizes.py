"""Partition sizes stay bounded as the input grows, without changing the results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.making import collect_sorted_rows
from txfeatures.features.counts import build_count_intervals
from txfeatures.features.requests import REQUEST_MILLIS, with_recent_activity
from txfeatures.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    TASK_ROWS_SETTING,
    count_by_key_with_skew,
    find_hot_keys,
)
from txfeatures.schemas import TIMESTAMP_MILLIS, USER, USER_TIME_KEYS

ROWS, TASK_ROWS = 30_000, 1000

# SQL expressions that derive the user and the timestamp from the row id.
DATA_DISTRIBUTIONS = {
    "even": ("id % 3001", "id * 9000"),
    "hot": ("if(id % 11 = 0, -1, id % 3001)", "id * 9000"),
    "flooded": (
        "if(id % 7 = 0, -1, id % 3001)",
        "if(id % 7 = 0 AND id % 5 > 0, 9000, id * 9000)",
    ),
}


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, TASK_ROWS)
    session.conf.set(MIN_HOT_ROWS_SETTING, 100)
    return session


def generate_archive(spark, distribution: str):
    user_expr, millis_expr = DATA_DISTRIBUTIONS[distribution]
    return spark.range(0, ROWS, 1, 2).selectExpr(
        "id", f"{user_expr} AS {USER}", f"{millis_expr} AS {TIMESTAMP_MILLIS}"
    )


def max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("shape", DATA_DISTRIBUTIONS)
def test_recent_activity_has_bounded_partition_size(spark, small_tasks, shape):
    def build_request_features(session):
        archive_df = generate_archive(session, shape)
        requests_df = archive_df.filter("id % 3 = 0").withColumnRenamed(
            TIMESTAMP_MILLIS, REQUEST_MILLIS
        )
        return with_recent_activity(requests_df, archive_df)

    features_df = build_request_features(small_tasks)
    # A quarter of a task's rows are requests.
    assert max_partition_size(features_df) * 4 < 3 * TASK_ROWS
    assert collect_sorted_rows(features_df) == collect_sorted_rows(
        build_request_features(spark)
    )


@pytest.mark.parametrize("shape", DATA_DISTRIBUTIONS)
def test_count_intervals_have_bounded_partition_size(spark, small_tasks, shape):
    intervals_df = build_count_intervals(generate_archive(small_tasks, shape))
    assert (
        max_partition_size(intervals_df.filter(F.isnotnull("valid_to_millis")))
        < 3 * TASK_ROWS
    )
    assert collect_sorted_rows(intervals_df) == collect_sorted_rows(
        build_count_intervals(generate_archive(spark, shape))
    )


@pytest.mark.parametrize("user", ["id", "if(id % 11 = 0, -1, id)"])
def test_current_counts_have_bounded_partition_size_with_many_users(small_tasks, user):
    archive_df = small_tasks.range(ROWS).selectExpr(
        f"{user} AS {USER}", f"id * 9000 AS {TIMESTAMP_MILLIS}"
    )
    current_df = (
        build_count_intervals(archive_df)
        .filter(F.isnull("valid_to_millis"))
        .drop("valid_to_millis")
    )
    assert max_partition_size(current_df) < 2 * TASK_ROWS
    assert collect_sorted_rows(current_df) == collect_sorted_rows(
        archive_df.groupBy(USER).agg(F.max(TIMESTAMP_MILLIS), F.count("*"))
    )


@pytest.mark.parametrize("shape", DATA_DISTRIBUTIONS)
def test_user_timestamp_counts_have_bounded_partition_size(small_tasks, shape):
    archive_df = generate_archive(small_tasks, shape)
    hot_keys = find_hot_keys(archive_df, USER_TIME_KEYS)
    assert bool(hot_keys) == (shape == "flooded")
    counts_df = count_by_key_with_skew(archive_df, hot_keys)
    assert max_partition_size(counts_df) < 2 * TASK_ROWS
    expected = Counter(collect_sorted_rows(archive_df, *USER_TIME_KEYS))
    assert collect_sorted_rows(counts_df) == [
        (*key, count) for key, count in expected.items()
    ]


def test_keys_exceeding_task_size_are_hot_regardless_of_partition_count(small_tasks):
    df = small_tasks.range(ROWS).selectExpr("if(id < 24000, id % 20, id) AS key")
    assert len(find_hot_keys(df, ["key"]).hashes) == 20
