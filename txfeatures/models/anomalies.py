"""Unsupervised per-user anomaly scoring for transactions.

Each transaction is compared with the user's other transactions by amount, time of day and
counterpart. Each comparison yields a surprisal in nats, where 0 is most typical. User baselines
are shrunk towards the population baseline to avoid overfitting short histories.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from txfeatures.functions.clock import local_hour
from txfeatures.functions.values import IMPLAUSIBLE_AMOUNT_THRESHOLD, abs_amount
from txfeatures.operators.bounded import broadcast_if_small
from txfeatures.operators.running import running_over_points, total
from txfeatures.operators.skew import find_hot_keys, lookup_join
from txfeatures.schemas import TIMESTAMP_MILLIS, TRANSACTION_SCHEMA, USER
from txfeatures.workspace import materialize

# Weight of the population prior, as an equivalent number of the user's own transactions.
PRIOR_WEIGHT = 5
TIME_OF_DAY_BUCKETS = 8
# Log amounts follow a Student's t distribution, whose heavy tails keep one signal from dominating.
DEGREES_OF_FREEDOM = 8
MIN_VARIANCE = 0.01
SCORE_DECIMALS = 3


def _log_amount() -> Column:
    """Return log1p of the absolute amount, or null for amounts excluded from the baselines."""
    amount = abs_amount(F.col("amount"))
    return F.when(amount < IMPLAUSIBLE_AMOUNT_THRESHOLD, F.log1p(amount))


def _time_of_day_bucket() -> Column:
    return (local_hour(F.col(TIMESTAMP_MILLIS)) * TIME_OF_DAY_BUCKETS / 24).cast("int")


def build_user_baselines(transactions: DataFrame) -> DataFrame:
    """Aggregate log amounts, times of day and one-off counterparts into a fixed-size row per user."""
    bucket_aggs = {
        f"part_{n}": F.count_if(_time_of_day_bucket() == n)
        for n in range(TIME_OF_DAY_BUCKETS)
    }
    amount_aggs = {
        "rows": F.count("*"),
        "sized": F.count(_log_amount()),
        "size_sum": F.zeroifnull(F.sum(_log_amount())),
        "size_squares": F.zeroifnull(F.sum(_log_amount() ** 2)),
    }
    pair_stats = transactions.groupBy(USER, "counterpart_id").agg(
        *(expr.alias(name) for name, expr in (amount_aggs | bucket_aggs).items())
    )
    return pair_stats.groupBy(USER).agg(
        *(F.sum(name).alias(name) for name in amount_aggs),
        F.array(*map(F.sum, bucket_aggs)).alias("parts"),
        F.count_if(F.col("rows") == 1).alias("one_offs"),
    )


def rank_anomalies(transactions: DataFrame) -> DataFrame:
    """Return each transaction with its three surprisals, their sum as ``score``, and ``rank_no``.

    Rank 1 is the most anomalous, and equal scores share a rank.
    """
    baselines = materialize(build_user_baselines(transactions), "habits")
    population = _compute_population_baseline(baselines)
    join_keys = [USER, "counterpart_id"]
    one_offs = transactions.groupBy(*join_keys).count().filter(F.col("count") == 1)
    with_one_offs = lookup_join(
        transactions.select(*TRANSACTION_SCHEMA.names), one_offs, join_keys
    )
    enriched = lookup_join(
        with_one_offs, baselines, [USER], "inner", find_hot_keys(transactions, [USER])
    )

    surprisals = {
        "amount_surprise": _amount_surprisal(population),
        "hour_surprise": _hour_surprisal(population),
        "counterpart_surprise": _counterpart_surprisal(
            population, F.col("count").isNotNull()
        ),
    }
    rounded = (
        F.round(expr, SCORE_DECIMALS).alias(name) for name, expr in surprisals.items()
    )
    score = F.round(sum(map(F.col, surprisals)), SCORE_DECIMALS)
    scored = enriched.select(*TRANSACTION_SCHEMA.names, *rounded).withColumn(
        "score", score
    )
    return _rank_by_score(materialize(scored, "surprises"))


def _compute_population_baseline(baselines: DataFrame) -> Row:
    """Average the user baselines, weighting users equally regardless of transaction count."""
    mean = F.avg(F.try_divide("size_sum", "sized"))
    variance = F.avg(F.try_divide("size_squares", "sized")) - mean**2
    shares = (
        (F.sum(F.col("parts")[n] / F.col("rows")) + 1)
        / (F.count("*") + TIME_OF_DAY_BUCKETS)
        for n in range(TIME_OF_DAY_BUCKETS)
    )
    return baselines.agg(
        F.zeroifnull(mean).alias("mean"),
        F.zeroifnull(variance).alias("variance"),
        F.array(*map(F.zeroifnull, shares)).alias("shares"),
        F.zeroifnull(F.avg(F.col("one_offs") / F.col("rows"))).alias("one_off_share"),
    ).first()


def _amount_surprisal(population: Row) -> Column:
    log_amount = _log_amount()
    other_count = F.col("sized") - log_amount.isNotNull().cast("int")
    other_sum = F.col("size_sum") - F.zeroifnull(log_amount)
    other_sum_squares = F.col("size_squares") - F.zeroifnull(log_amount**2)
    sum_sq_dev = other_sum_squares - F.zeroifnull(
        F.try_divide(other_sum**2, other_count)
    )

    mean = (other_sum + PRIOR_WEIGHT * population.mean) / (other_count + PRIOR_WEIGHT)
    variance = (sum_sq_dev + PRIOR_WEIGHT * population.variance) / (
        other_count + PRIOR_WEIGHT
    )
    observed = F.coalesce(log_amount, F.log1p(F.lit(IMPLAUSIBLE_AMOUNT_THRESHOLD)))
    squared_z = (observed - mean) ** 2 / F.greatest(variance, F.lit(MIN_VARIANCE))
    return (DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(squared_z / DEGREES_OF_FREEDOM)


def _hour_surprisal(population: Row) -> Column:
    """Score how rare the time-of-day bucket is for the user, relative to a uniform distribution."""
    bucket = _time_of_day_bucket()
    smoothed = (
        F.col("parts")[bucket] - 1 + PRIOR_WEIGHT * F.lit(population.shares)[bucket]
    )
    share = smoothed / (F.col("rows") - 1 + PRIOR_WEIGHT)
    return F.greatest(F.lit(0.0), -F.log(share * TIME_OF_DAY_BUCKETS))


def _counterpart_surprisal(population: Row, is_one_off: Column) -> Column:
    """Score an unseen counterpart from the rate of one-off counterparts (Good-Turing estimate)."""
    smoothed = F.col("one_offs") - 1 + PRIOR_WEIGHT * population.one_off_share
    return F.when(
        is_one_off, F.log((F.col("rows") - 1 + PRIOR_WEIGHT) / smoothed)
    ).otherwise(0.0)


def _rank_by_score(scored: DataFrame) -> DataFrame:
    """Compute ranks from a histogram of the scores to avoid sorting the transactions."""
    sort_key = F.rint(-F.col("score") * 10**SCORE_DECIMALS).cast("long")
    histogram = scored.groupBy("score").count().withColumn("place", sort_key)
    cumulative = running_over_points(
        histogram, [], "place", {"above": total(F.col("count"), lag=1)}
    )
    rank = (F.zeroifnull("above") + 1).alias("rank_no")
    ranks = materialize(cumulative.select("score", rank), "ranks")
    return scored.join(broadcast_if_small(ranks), "score").select(
        *scored.columns, "rank_no"
    )
