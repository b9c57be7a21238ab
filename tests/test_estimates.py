"""Tests that compare approximate reports with exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparing import run_sql
from tests.making import collect_sorted_rows
from txfeatures.functions.clock import DAY
from txfeatures.plans import reports
from txfeatures.plans.reports_sql import EXACT_ACTIVE_USERS
from txfeatures.reports import estimates
from txfeatures.schemas import TIMESTAMP_MILLIS, USER


@pytest.fixture(scope="module", params=["stored", "awkward"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "stored":
        return str(data_root / "sf0.1")
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


def test_active_user_estimates_are_within_five_percent(spark, data_dir):
    exact = run_sql(EXACT_ACTIVE_USERS, data_dir).sort_by("event_day")
    actual = reports.approx_active_users(spark, data_dir).toArrow().sort_by("event_day")
    for name in ("event_day", "transaction_count"):
        assert actual[name].equals(exact[name])
    for name in ("daily_users", "weekly_users"):
        assert actual[name].to_pylist() == pytest.approx(
            exact[name].to_pylist(), rel=0.05, abs=2
        )


def test_duplicates_and_row_order_do_not_change_estimates(spark):
    df = spark.range(0, 90_000, 1, 1).select(
        F.col("id").cast("int").alias(USER),
        (F.col("id") % 2 * DAY).alias(TIMESTAMP_MILLIS),
    )
    baseline, with_duplicates = (
        collect_sorted_rows(
            estimates.active_users(estimates.build_daily_user_sketches(input_df))
        )
        for input_df in (df, df.union(df).repartition(5))
    )
    assert [row[2:] for row in baseline] == [row[2:] for row in with_duplicates]
    assert baseline[1][2:] == pytest.approx((45_000, 90_000), rel=0.05)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sql = "SELECT currency, abs(amount::DOUBLE) AS size FROM txn_archive WHERE isfinite(amount)"
    groups = run_sql(sql, data_dir).to_pandas().groupby("currency")["size"]
    actual = reports.approx_amount_quantiles(spark, data_dir).collect()
    assert {row.currency: row.value_count for row in actual} == groups.size().to_dict()
    for row in actual:
        amounts = np.sort(groups.get_group(row.currency))
        tolerance = 0.005 * row.value_count + 1
        for quantile, amount in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.flatnonzero(amounts == amount) + 1
            assert np.abs(ranks - quantile * len(amounts)).min() <= tolerance


def test_finds_heavy_users_regardless_of_row_distribution(spark):
    user_expr = "CASE WHEN id < 1000 THEN 1 WHEN id % 97 = 0 THEN 2 WHEN id % 250 = 1 THEN 3 ELSE id END"
    df = spark.range(100_000).selectExpr(f"int({user_expr}) AS {USER}")
    assert collect_sorted_rows(estimates.find_heavy_users(df)) == [
        (1, 1000, 100_000),
        (2, 1020, 100_000),
    ]
