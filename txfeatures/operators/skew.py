"""Hot key detection and skew-aware joins that avoid shuffling hot keys."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from txfeatures.operators.bounded import MAX_BROADCAST_ROWS
from txfeatures.session import shuffle_partitions

MIN_HOT_ROWS_SETTING = "spark.txfeatures.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 50_000

TASK_ROWS_SETTING = "spark.txfeatures.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

# Target sample size for the smallest hot key: enough to estimate its row count within 10%.
_SAMPLED_ROWS_PER_HOT_KEY = 500

# Salt buckets are much smaller than a shuffle partition, so that hashing distributes them evenly.
_LANES_PER_PARTITION = 8


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the hot values of the key columns, each mapped to its salt bucket count.

    The hashes only select between two equivalent execution strategies. A missed key or a hash
    collision affects performance, never correctness. ``row_count`` is the estimated total across
    all keys; it is 0 if the input is small or was not sampled.
    """

    keys: tuple[str, ...]
    hashes: Mapping[int, int]
    row_count: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def match(self) -> Column:
        """True for the rows of a hot key, false for all others, never null."""
        return F.xxhash64(*self.keys).isin(list(self.hashes))

    @property
    def lanes(self) -> Column:
        """The number of salt buckets for a row's key; 1 unless it is hot."""
        hashes_by_count = defaultdict(list)
        for key_hash, bucket_count in self.hashes.items():
            hashes_by_count[bucket_count].append(key_hash)
        cases = (
            F.when(F.xxhash64(*self.keys).isin(hashes), n)
            for n, hashes in hashes_by_count.items()
        )
        return F.coalesce(*cases, F.lit(1))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> HotKeys:
    """Find the keys with more rows than an average ``repartition_by_keys`` partition.

    The number of hot keys is bounded by the partition count. They are detected from a sample of
    the key columns. Pass ``row_count``, if known, to skip sampling for small inputs.
    """
    return find_hot_keys_by_level(rows, [keys], row_count)[0]


def find_hot_keys_by_level(
    rows: DataFrame, levels: Sequence[Sequence[str]], row_count: int | None = None
) -> list[HotKeys]:
    """Find hot keys for several grouping levels in one pass. Levels go from coarsest to finest."""
    hashes_by_level: list[dict[int, int]] = [{} for _ in levels]
    min_rows, estimated_rows = _get_min_hot_rows(rows.sparkSession), 0
    if row_count is None or row_count >= min_rows:
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
        hashes = (
            F.xxhash64(*keys).alias(f"level_{index}")
            for index, keys in enumerate(levels)
        )
        sample = rows.select(*levels[-1]).sample(fraction, seed=0).select(*hashes)
        groups = (
            sample.rollup(*sample.columns)
            .agg(
                F.count("*").alias("size"),
                F.bit_count(F.grouping_id()).alias("rolled_up"),
            )
            .filter(F.col("size") >= min_rows * fraction)
            .orderBy(F.desc("size"), F.desc("rolled_up"))
        )
        top_groups, estimated_rows = _sample_largest_groups(
            groups, len(levels), fraction
        )
        hot_threshold = (
            top_groups[0].size / _get_partition_count(rows.sparkSession, estimated_rows)
            if top_groups
            else 0
        )
        bucket_size = max(hot_threshold / _LANES_PER_PARTITION, min_rows * fraction / 2)
        for group in top_groups[1:]:
            if group.size >= hot_threshold:
                level = len(levels) - 1 - group.rolled_up
                hashes_by_level[level][group[level]] = 2 ** math.ceil(
                    math.log2(group.size / bucket_size)
                )
    return [
        HotKeys(tuple(keys), hashes, estimated_rows)
        for keys, hashes in zip(levels, hashes_by_level)
    ]


def _sample_largest_groups(
    groups: DataFrame, level_count: int, fraction: float
) -> tuple[list[Row], int]:
    """Return the candidate hot groups in the sample and the estimated input row count.

    The largest group is the rollup's grand total, so the maximum number of hot groups is only
    known after the first fetch.
    """
    spark = groups.sparkSession
    limit = shuffle_partitions(spark) * level_count + 1
    top_groups = groups.take(limit)
    estimated_rows = round(top_groups[0].size / fraction) if top_groups else 0
    task_count = _get_partition_count(spark, estimated_rows)
    if (
        len(top_groups) == limit <= task_count * level_count
        and top_groups[-1].size >= top_groups[0].size / task_count
    ):
        top_groups = groups.take(task_count * level_count + 1)
    return top_groups, estimated_rows


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys`` to bound task size in a window or aggregation.

    Spark never exceeds the session's shuffle partition count, and coalesces partitions by compressed
    size, which greatly underestimates memory use for narrow rows. Small inputs are left unchanged.
    """
    if _is_small_input(rows.sparkSession, row_count):
        return rows
    return rows.repartition(_get_partition_count(rows.sparkSession, row_count), *keys)


def count_by_key_with_skew(rows: DataFrame, hot: HotKeys) -> DataFrame:
    """Return the row ``count`` per value of ``hot.keys``, for data where most keys are unique.

    Map-side aggregation of unique keys would save nothing and hold a whole input split in memory.
    They are shuffled directly into bounded partitions, and only hot keys are pre-aggregated.
    """
    keys = list(hot.keys)
    if _is_small_input(rows.sparkSession, hot.row_count):
        return rows.groupBy(keys).count()
    non_hot_counts = (
        repartition_by_keys(rows.filter(~hot.match), keys, hot.row_count)
        .groupBy(keys)
        .count()
    )
    if not hot:
        return non_hot_counts
    return non_hot_counts.unionByName(rows.filter(hot.match).groupBy(keys).count())


def _is_small_input(spark: SparkSession, row_count: int) -> bool:
    min_tasks = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return row_count <= min_tasks * _get_rows_per_task(spark)


def _get_partition_count(spark: SparkSession, row_count: int) -> int:
    return max(
        shuffle_partitions(spark), math.ceil(row_count / _get_rows_per_task(spark))
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _get_min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a lookup ``table`` of any size that has at most one row per key.

    Hot keys use a broadcast join to avoid a shuffle, broadcasting at most one lookup row per hot
    key. All other rows use a regular join. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``, and the join keys must have the same types on both sides.
    Pass ``hot`` if it is cheaper to detect from another DataFrame than from ``rows``.
    """
    if hot is None:
        hot = find_hot_keys(rows, keys)
    return lookup_join_presplit(
        rows.filter(~hot.match), rows.filter(hot.match), table, hot, how
    )


def lookup_stored(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a narrow, materialized table, by broadcast if it is small or else by ``lookup_join``."""
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), list(keys), how)
    return lookup_join(rows, table, keys, how)


def lookup_join_presplit(
    non_hot_rows: DataFrame,
    hot_rows: DataFrame,
    table: DataFrame,
    hot: HotKeys,
    how: str,
) -> DataFrame:
    """Perform a ``lookup_join`` on rows that are already split by non-hot and hot keys."""
    keys = list(hot.keys)
    joined = non_hot_rows.join(table, keys, how)
    if not hot:
        return joined
    return joined.unionByName(
        hot_rows.join(F.broadcast(table.filter(hot.match)), keys, how)
    )
