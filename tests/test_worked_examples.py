"""Test reports and audits on a small synthetic dataset against hand-computed results."""

import math
from datetime import date

import pytest

from tests.awkward import write_tables
from tests.making import T0, collect_sorted_rows, encode_transaction
from txfeatures.audits.archive import summarize_resend_delays
from txfeatures.functions.clock import DAY, HOUR, MINUTE, SECOND
from txfeatures.plans.catalog import PLANS
from txfeatures.sources.tables import Tables

JAN_1 = date(2025, 1, 1)
JAN_2 = date(2025, 1, 2)
EPOCH = date(1970, 1, 1)
LATER = T0 + 6 * HOUR


def archived(user, millis, amount, currency, counterpart, bucket):
    return user, millis, amount, currency, counterpart, f"topics/t/{bucket}/f"


def record(partition, offset, key, value, timestamp_millis=T0):
    return key, value, "made", partition, offset, timestamp_millis * 1000


TABLES = {
    "txn_archive": [
        archived(1, T0, 10.0, "EUR", 30, "2025-01-01/05/30"),
        archived(1, T0, 10.0, "EUR", 30, "2025-01-02/05/30"),
        archived(1, T0 + DAY, -2.5, "EUR", 31, "2025-01-02/05/30"),
        archived(1, T0 + DAY + 1, math.nan, "eur", 30, "2025-01-02/05/30"),
        archived(2, T0, 1.0, "USD", 30, "2025-01-01/05/30"),
        archived(3, 0, 1.0, "USD", 30, "2025-01-01/05/30"),
    ],
    "txn_topic": [
        record(0, 10, b"01", encode_transaction(1, T0)),
        record(0, 15, b"01", encode_transaction(1, T0 - SECOND), LATER),
        record(0, 16, b"2", encode_transaction(2, T0 - 2 * HOUR), LATER),
        record(1, 5, None, encode_transaction(1, T0 + 1), LATER),
        record(1, 6, None, None, LATER),
    ],
    "live_topic": [
        record(0, 1, "7", "5"),
        record(0, 2, "7", "x"),
        record(0, 4, "7", "1"),
    ],
    "kv_snapshot": [("3", "2"), ("03", "1")],
    "consumer_offsets": [("early", 0, 3), ("late", 0, 11), ("late", 1, 7)],
    "score_requests": [(1, 1, T0 + HOUR, 5.0, 0), (2, 9, T0, 5.0, 0)],
}

# Smoothed proportions per bin, for the current day (counts 3, 4) and the previous day (1, 2, 2).
BIN_PROPORTIONS = [
    (1 / 18, 2 / 19),
    (2 / 18, 3 / 19),
    (2 / 18, 1 / 19),
    *[(1 / 18, 1 / 19)] * 13,
]
EXPECTED_PSI = sum(
    (current - previous) * math.log(current / previous)
    for current, previous in BIN_PROPORTIONS
)

EXPECTED = {
    "consumer_lag": [
        ("early", 0, 3, 17, 3, T0, True),
        ("early", 1, None, 7, 2, LATER, False),
        ("late", 0, 11, 17, 2, LATER, False),
        ("late", 1, 7, 7, 0, None, False),
    ],
    "partition_balance": [
        (0, 3, 0.6, 63, 2, "3031", 2),
        (1, 2, 0.4, 21, 0, None, None),
    ],
    "record_key_audit": [(1, 3, 1, 0, 2), (2, 1, 0, 1, 1)],
    "watermark_delay_tuning": [
        *((delay, 2, 2, 0.5) for delay in (0, SECOND)),
        *((delay, 1, 1, 0.25) for delay in (MINUTE, 10 * MINUTE, HOUR)),
        (DAY, 0, 0, 0.0),
    ],
    "schema_version_usage": [
        (T0, 1, 1, 1, 1.0),
        (LATER, None, None, 1, 0.25),
        (LATER, 1, 1, 3, 0.75),
    ],
    "serving_skew_audit": [("03", 1, None, "unknown_key"), ("3", 2, 1, "too_high")],
    "live_count_regressions": [(0, 4, "7", 1, 1, 5)],
    "archive_quality_report": [
        ("2025-01-01", 3, 0, 0, 1, 2),
        ("2025-01-02", 3, 1, 1, 0, 2),
    ],
    "archive_lateness": [(JAN_1, EPOCH, 20_089, 1, 1), (JAN_2, JAN_1, 1, 1, 1)],
    "running_balance": [
        (1, "EUR", T0, 2000, 2000),
        (1, "EUR", T0 + DAY, -250, 1750),
        (1, "eur", T0 + DAY + 1, 0, 0),
        (2, "USD", T0, 100, 100),
        (3, "USD", 0, 100, 100),
    ],
    "counterpart_novelty": [
        (1, T0, 30, 2, True, 1),
        (1, T0 + DAY, 31, 1, True, 2),
        (1, T0 + DAY + 1, 30, 3, False, 2),
        (2, T0, 30, 1, True, 1),
        (3, 0, 30, 1, True, 1),
    ],
    "request_leakage_audit": [(1, 1, 2, 1), (2, 9, 0, 0)],
    "feature_drift": [
        (EPOCH, 1, 1.0, None),
        (JAN_1, 3, pytest.approx(5 / 3), None),
        (JAN_2, 2, 3.5, pytest.approx(EXPECTED_PSI)),
    ],
    "cohort_retention": [
        (EPOCH, 0, 1, 1, 1.0),
        (JAN_1, 0, 2, 2, 1.0),
        (JAN_1, 1, 1, 2, 0.5),
    ],
    "daily_feature_snapshot": [
        (EPOCH, 3, 1, 1),
        *((JAN_1, *row) for row in [(1, 2, 2), (2, 1, 1), (3, 0, 1)]),
        *((JAN_2, *row) for row in [(1, 2, 4), (2, 0, 1), (3, 0, 1)]),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_matches_hand_computed_results(spark, data_dir, name):
    assert collect_sorted_rows(PLANS[name](spark, data_dir)) == EXPECTED[name]


def test_resend_delay_threshold_is_inclusive(spark, data_dir):
    delays_df = summarize_resend_delays(
        Tables(spark, data_dir).read("txn_archive"), [DAY - 1, DAY]
    )
    assert collect_sorted_rows(delays_df) == [(DAY - 1, 0, 1), (DAY, 1, 0)]
