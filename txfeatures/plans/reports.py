"""Scheduled reports over the archive."""

from pyspark.sql import DataFrame, SparkSession

from txfeatures.reports import daily, estimates, network
from txfeatures.sinks.tables import replace_days
from txfeatures.sources.tables import Tables, read_parquet
from txfeatures.workspace import get_job_folder


def daily_feature_snapshot(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Write each user's end-of-day count to a table partitioned by day and read it back."""
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, root, "daily_feature_snapshot")
    return _materialise_by_day(
        daily.build_feature_snapshots(tables.read("txn_archive")), job_dir
    )


def daily_currency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions, users, debits and credits per day and currency, with totals."""
    return daily.build_currency_report(_read_archive(spark, data_dir))


def top_users_daily(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank the most active users of each day."""
    return daily.find_top_users(_read_archive(spark, data_dir), top)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first transaction date."""
    return daily.cohort_retention(_read_archive(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in the count feature's distribution."""
    return daily.feature_drift(_read_archive(spark, data_dir))


def approx_active_users(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Store one user sketch per day and estimate daily and weekly active users from them."""
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, root, "approx_active_users")
    sketches = estimates.build_daily_user_sketches(tables.read("txn_archive"))
    return estimates.active_users(_materialise_by_day(sketches, job_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction amount quantiles per currency."""
    return estimates.estimate_amount_quantiles(_read_archive(spark, data_dir))


def approx_heavy_users(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters with at least ``share`` of archive rows, without a counter per user."""
    return estimates.find_heavy_users(_read_archive(spark, data_dir), share)


def payment_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users who transact repeatedly with low-degree counterparts."""
    return network.payment_components(_read_archive(spark, data_dir))


def money_flow_rank(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute PageRank scores for users and counterparts in the payment graph."""
    return network.money_flow_rank(_read_archive(spark, data_dir), iterations)


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("txn_archive")


def _materialise_by_day(rows: DataFrame, path: str) -> DataFrame:
    replace_days(rows, path)
    return read_parquet(rows.sparkSession, path, rows.schema).select(*rows.columns)
