"""Feature tables for model training."""

from pyspark.sql import DataFrame, SparkSession

from txfeatures.features import activity
from txfeatures.features.counts import build_count_intervals
from txfeatures.features.profiles import build_user_profiles
from txfeatures.features.requests import (
    with_leaked_count,
    with_recent_activity,
    with_stored_count,
)
from txfeatures.schemas import COUNT, USER
from txfeatures.sinks.tables import save_catalog_table
from txfeatures.sources.tables import Tables
from txfeatures.workspace import get_job_folder


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scoring request to the stored historical count as of the request time."""
    tables = Tables(spark, data_dir)
    joined = with_stored_count(
        tables.read("score_requests"), tables.read("history_files")
    )
    return joined.select("request_id", USER, "feature_timestamp_millis", COUNT)


def request_features(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Build the training table of labeled requests with point-in-time counts from the archive."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "request_features")
    features = with_recent_activity(
        tables.read("score_requests"), tables.read("txn_archive")
    ).select("request_id", USER, COUNT, "count_24h", "millis_since_last", "is_fraud")
    return save_catalog_table(features, out, "request_features")


def request_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many transactions in each request's backfilled count arrived after scoring."""
    tables = Tables(spark, data_dir)
    leakage = with_leaked_count(
        tables.read("score_requests"), tables.read("txn_archive")
    )
    return leakage.select("request_id", USER, COUNT, "leaked_count")


def history_intervals(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Build a catalog table of running counts with their validity intervals (SCD Type 2)."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "history_intervals")
    intervals = build_count_intervals(tables.read("txn_archive"))
    return save_catalog_table(intervals, out, "history_intervals")


def trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's trailing 1-hour, 24-hour and 7-day counts for each transaction."""
    return activity.compute_trailing_counts(Tables(spark, data_dir).read("txn_archive"))


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running balance of credits and debits per user and currency."""
    return activity.running_balance(Tables(spark, data_dir).read("txn_archive"))


def counterpart_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each transaction's counterpart is new to the user."""
    return activity.counterpart_novelty(Tables(spark, data_dir).read("txn_archive"))


def user_profile_features(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Build a catalog table of lifetime features per user."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "user_profile_features")
    profiles = build_user_profiles(tables.read("txn_archive"))
    return save_catalog_table(profiles, out, "user_profile_features")
