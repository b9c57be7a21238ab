"""Collect and broadcast helpers guarded by size limits."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

MAX_COLLECTED_ROWS = 100_000
MAX_BROADCAST_ROWS = 1_000_000
MAX_PROBED_KEYS = 500


def collect_small(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small settings or totals table. Raise instead of truncating if it exceeds ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def build_semi_join_keys(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Return the ``key`` values for a semi-join, broadcast if small and deduplicated otherwise."""
    key_values = df.select(key)
    return (
        F.broadcast(key_values)
        if row_count <= MAX_BROADCAST_ROWS
        else key_values.distinct()
    )


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it has at most ``limit`` rows."""
    return F.broadcast(df) if df.count() <= limit else df


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``table`` by the keys in ``keys_df``. Other rows may remain, so a join must follow.

    A small key set is pushed down as a filter, letting Parquet skip most of a table sorted by that
    key. A large key set would touch every page anyway.
    """
    distinct_keys = keys_df.select(key).distinct().take(MAX_PROBED_KEYS + 1)
    if len(distinct_keys) > MAX_PROBED_KEYS:
        return table
    return table.filter(F.col(key).isin([value for (value,) in distinct_keys]))
