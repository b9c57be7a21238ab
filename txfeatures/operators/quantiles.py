"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.operators.bounded import broadcast_if_small
from txfeatures.operators.running import running_over_points, total
from txfeatures.workspace import materialize


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return, per key, the ``count`` n and the integer values at ranks ceil(percentile * n / 100).

    0 gives the minimum and 100 the maximum. Spark's ``percentile_disc`` buffers each group's
    values in one task's memory; this derives the ranks from a cumulative histogram instead.
    """
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("rows")), "histogram"
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("rows").alias("count"))
    ranked = running_over_points(
        histogram, keys, value_col, {"rank": total(F.col("rows"))}
    )
    percentile_cols = (
        F.min(
            F.when(F.col("rank") * 100 >= F.col("count") * percentile, F.col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    )
    return (
        ranked.join(broadcast_if_small(group_sizes), list(keys))
        .groupBy(*keys, "count")
        .agg(*percentile_cols)
    )
