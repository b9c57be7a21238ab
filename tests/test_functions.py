import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from txfeatures.functions import buckets, clock, values


@pytest.fixture
def evaluate(spark):
    def apply_to_literals(func, inputs, dtype):
        return list(
            spark.range(1).select(*(func(F.lit(x).cast(dtype)) for x in inputs)).first()
        )

    return apply_to_literals


def utc_millis(text: str) -> int:
    return round(datetime.fromisoformat(f"{text}+00:00").timestamp() * 1000)


def test_buckets_use_local_time_and_calendar_year(evaluate):
    expected = {
        utc_millis("2024-01-01 18:29:59.999"): "2024-01-01/23/59",
        utc_millis("2024-01-01 18:30:00"): "2024-01-02/00/00",
        utc_millis("2024-01-01 04:40:00"): "2024-01-01/10/10",
        utc_millis("2024-12-30 00:00:00"): "2024-12-30/05/30",
        utc_millis("1969-12-31 18:29:59.999"): "1969-12-31/23/59",
        2**63 - 1: "unknown",
        -(2**63): "unknown",
    }
    assert evaluate(buckets.bucket_at, expected, "long") == list(expected.values())


def test_bucket_is_parsed_from_path_by_position(evaluate):
    paths = [
        "a/2024-12-20/10/10/f",
        "2024-12-20/10/10/f",
        "2024-12-20/10/10",
        "a/2024-12-20/1/1/f",
    ]
    bucket = "2024-12-20/10/10"
    assert evaluate(buckets.bucket_of, paths, "string") == [
        bucket,
        bucket,
        "unknown",
        "unknown",
    ]
    day = bucket[:10]
    assert evaluate(buckets.folder_day_of, paths, "string") == [
        day,
        day,
        "unknown",
        day,
    ]


def test_bucket_start_is_null_for_invalid_buckets(evaluate):
    invalid_names = [
        "2023-02-29/00/00",
        "2024-01-02/24/00",
        "2024-01-02/00/60",
        "unknown",
    ]
    names = ["2024-01-02/00/00", *invalid_names]
    starts = evaluate(buckets.bucket_start, names, "string")
    assert starts == [utc_millis("2024-01-01 18:30:00"), None, None, None, None]


def test_mirror_path_replaces_dataset_but_not_segments_with_same_name(evaluate):
    paths = ["s3a://t/topics/t/2024-12-20/10/10/t.parquet", "t/d/h/m/f", "d/h/m/f"]
    mirror_paths = evaluate(
        lambda path: buckets.build_mirror_path(path, "new", "out"), paths, "string"
    )
    assert mirror_paths == [
        "s3a://t/topics/new/2024-12-20/10/10/out",
        "new/d/h/m/out",
        None,
    ]


def test_local_day_boundary_matches_day_start_millis(evaluate):
    start = clock.day_start_millis(date(2024, 12, 28))
    assert start == utc_millis("2024-12-27 18:30:00")
    days = evaluate(clock.local_day, [start - 1, start, 2**63 - 1], "long")
    assert days == [date(2024, 12, 27), date(2024, 12, 28), None]


def test_floor_rounds_toward_negative_infinity(evaluate):
    numbers = [-11, -10, -1, 0, 9, 2**62 + 1]
    assert evaluate(lambda n: clock.floor_div(n, 10), numbers, "long") == [
        n // 10 for n in numbers
    ]
    floors = evaluate(lambda n: clock.floor_to(n, 10), numbers, "long")
    assert floors == [n // 10 * 10 for n in numbers]


def test_keys_are_zero_padded_without_truncation(evaluate):
    keys = evaluate(values.padded_key, [0, 7, 10, 123, -7], "int")
    assert keys == ["00", "07", "10", "123", "-7"]


def test_served_count_accepts_only_up_to_18_ascii_digits(evaluate):
    raw_values = ["007", "9" * 18, "9" * 19, "", "4\n", " 4", "-4", "٤"]
    assert (
        evaluate(values.served_count, raw_values, "string")
        == [7, 10**18 - 1] + [None] * 6
    )


def test_amounts_round_half_even_and_normalize_negative_zero(evaluate):
    rounded = evaluate(
        values.rounded_amount, [0.125, 0.375, -12.346, -0.004, -0.0], "double"
    )
    assert list(map(str, rounded)) == ["0.12", "0.38", "-12.35", "0.0", "0.0"]


def test_invalid_amounts_convert_to_zero_cents(evaluate):
    amounts = [0.125, -0.375, 12.34, math.nan, -math.inf, 2e12]
    assert evaluate(values.cents, amounts, "float") == [12, -38, 1234, 0, 0, 0]


def test_nan_is_neither_debit_nor_credit(evaluate):
    amounts = [math.nan, math.inf, -math.inf, -0.0]
    assert evaluate(values.is_credit, amounts, "float") == [False, True, False, False]
    assert evaluate(values.is_debit, amounts, "float") == [False, False, True, False]
