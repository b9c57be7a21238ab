"""Approximate reports built from bounded-size sketches, for when exact results are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfeatures.functions.clock import local_day
from txfeatures.functions.values import is_finite, abs_amount
from txfeatures.schemas import TIMESTAMP_MILLIS, USER


def build_daily_user_sketches(transactions: DataFrame, lg_k: int = 14) -> DataFrame:
    """Return daily transaction counts and HyperLogLog user sketches (16 KiB, 0.8% error by default)."""
    return transactions.groupBy(
        local_day(F.col(TIMESTAMP_MILLIS)).alias("event_day")
    ).agg(
        F.count("*").alias("transaction_count"),
        F.hll_sketch_agg(USER, lg_k).alias("users"),
    )


def active_users(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily and rolling-window active users from ``build_daily_user_sketches`` output."""
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    is_current_day = F.col("age") == 0
    report = exploded.groupBy(F.date_add("event_day", "age").alias("event_day")).agg(
        F.max(F.when(is_current_day, F.col("transaction_count"))).alias(
            "transaction_count"
        ),
        _estimate_cardinality(
            F.hll_union_agg(F.when(is_current_day, F.col("users")))
        ).alias("daily_users"),
        _estimate_cardinality(F.hll_union_agg("users")).alias("weekly_users"),
    )
    return report.filter(F.col("transaction_count").isNotNull())


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, which makes the result independent of row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_amount_quantiles(
    transactions: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate p50, p90 and p99 absolute amounts per currency, within ``1 / accuracy`` rank error."""
    finite_df = transactions.filter(is_finite(F.col("amount")))
    quantiles = F.percentile_approx(
        abs_amount(F.col("amount")), [0.5, 0.9, 0.99], accuracy
    )
    return finite_df.groupBy("currency").agg(
        F.count("*").alias("value_count"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(["p50", "p90", "p99"])
        ),
    )


def find_heavy_users(transactions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: users with at least ``min_share`` of all rows.

    The first pass finds candidates with no false negatives, using ``2 / min_share`` counters per
    task. The second pass counts only those candidates.
    """
    total_rows = transactions.count()
    candidates = transactions.stat.freqItems([USER], min_share / 2).first()[0]
    return (
        transactions.filter(F.col(USER).isin(candidates))
        .groupBy(USER)
        .agg(
            F.count("*").alias("estimated_count"),
            F.lit(total_rows).cast("long").alias("total_rows"),
        )
        .filter(F.try_divide("estimated_count", "total_rows") >= min_share)
    )
