"""Gap detection in integer sequences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.operators.running import greatest, running_over_points


def find_missing_ranges(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Find the ranges of missing positions between existing ones, per key. Nulls are ignored.

    Returns the keys, ``first_missing``, ``last_missing`` and ``missing_count``.
    """
    current = F.col(position)
    previous = F.col("previous")
    with_previous = running_over_points(
        df.select(*keys, position),
        keys,
        position,
        {"previous": greatest(current, lag=1)},
    )
    return with_previous.filter(current - 1 > previous).select(
        *keys,
        (previous + 1).alias("first_missing"),
        (current - 1).alias("last_missing"),
        (current - previous - 1).alias("missing_count"),
    )
