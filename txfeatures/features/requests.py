"""Point-in-time features for scoring requests, excluding events after the request time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.functions.buckets import bucket_of, bucket_start
from txfeatures.functions.clock import DAY
from txfeatures.operators.asof import as_of_join
from txfeatures.operators.running import greatest, total
from txfeatures.schemas import COUNT, TIMESTAMP_MILLIS, USER
from txfeatures.workspace import materialize

REQUEST_MILLIS = "request_timestamp_millis"


def with_stored_count(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Join each distinct request to the latest count in ``history`` at or before the request time.

    Stored counts are used as is, and the highest count breaks timestamp ties. Unmatched requests
    get a count of 0 and a null ``feature_timestamp_millis``.
    """
    facts = history.withColumn(REQUEST_MILLIS, F.col(TIMESTAMP_MILLIS))
    aggregates = {"latest": greatest(F.struct(TIMESTAMP_MILLIS, COUNT))}
    return as_of_join(
        requests.distinct(), facts, [USER], REQUEST_MILLIS, aggregates
    ).select(
        *requests.columns,
        F.col("latest")[TIMESTAMP_MILLIS].alias("feature_timestamp_millis"),
        F.zeroifnull(F.col("latest")[COUNT]).alias(COUNT),
    )


def with_point_in_time_count(requests: DataFrame, transactions: DataFrame) -> DataFrame:
    """For each distinct request, count the user's transactions at or before the request time."""
    facts = transactions.withColumn(REQUEST_MILLIS, F.col(TIMESTAMP_MILLIS))
    joined = as_of_join(
        requests.distinct(), facts, [USER], REQUEST_MILLIS, {COUNT: total(F.lit(1))}
    )
    return joined.withColumn(COUNT, F.zeroifnull(COUNT))


def with_recent_activity(requests: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the user's lifetime count, 24-hour count and idle time to each distinct request."""
    facts = transactions.withColumn(REQUEST_MILLIS, F.col(TIMESTAMP_MILLIS))
    one = F.lit(1)
    aggregates = {
        COUNT: total(one),
        "expired": total(one, lag=DAY),
        "last": greatest(F.col(TIMESTAMP_MILLIS)),
    }
    return as_of_join(
        requests.distinct(), facts, [USER], REQUEST_MILLIS, aggregates
    ).select(
        *requests.columns,
        F.zeroifnull(COUNT).alias(COUNT),
        (F.zeroifnull(COUNT) - F.zeroifnull("expired")).alias("count_24h"),
        F.try_subtract(REQUEST_MILLIS, "last").alias("millis_since_last"),
    )


def with_leaked_count(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Add each distinct request's event-time count and the portion that had not yet arrived.

    A backfill counts late transactions from their event time, which the live count could not do.
    Training on ``leaked_count`` therefore leaks data that is unavailable at serving time. Arrival
    time is taken as the start of the row's minute bucket, or its event time if it has no bucket.
    """
    event_time = F.col(TIMESTAMP_MILLIS)
    as_of_time = F.col(REQUEST_MILLIS)
    bucketed = archive.select(
        USER, event_time, bucket_of(F.col("source_file")).alias("bucket")
    )
    arrival_time = F.greatest(event_time, bucket_start(F.col("bucket"))).alias(
        "known_from"
    )
    arrivals = materialize(bucketed.select(USER, event_time, arrival_time), "arrivals")
    timestamps = F.array_distinct(F.array(event_time, "known_from"))
    event_flag, arrival_flag = (
        (as_of_time == F.col(name)).cast("int")
        for name in (TIMESTAMP_MILLIS, "known_from")
    )
    aggregates = {
        COUNT: total(event_flag),
        "leaked_count": total(event_flag - arrival_flag),
    }
    facts = arrivals.withColumn(REQUEST_MILLIS, F.explode(timestamps))
    joined = as_of_join(requests.distinct(), facts, [USER], REQUEST_MILLIS, aggregates)
    return joined.fillna(0, list(aggregates))
