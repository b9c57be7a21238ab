"""Per-key running aggregates that avoid sorting a hot key's rows in a single task.

Both operators are equivalent to this window expression::

    fn(value) OVER (PARTITION BY keys ORDER BY position
                    RANGE BETWEEN UNBOUNDED PRECEDING AND lag PRECEDING)

Non-hot keys use that window directly. A hot key's positions are range-partitioned into slices, and
each slice gets a carry row that aggregates all earlier slices. The slices are then independent and
share a single shuffle with the non-hot keys. Its partition count scales with the row count.

A slice spans only ``2 ** SLICE_BITS`` positions, so only ties can make it too large. The rows of
such a hot slice are salted. The slice's values are pre-aggregated to one row per position and
replicated to every salt bucket, so the buckets are independent too. Nothing is joined or broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txfeatures.operators.skew import (
    HotKeys,
    find_hot_keys_by_level,
    repartition_by_keys,
)

SLICE_BITS = 16
MIN_POSITION = -(2**63)

# A row is output only in its home slice, the one containing its position. Copies in other slices
# and helper rows without a home slice only contribute to the aggregates.
SLICE = "_slice"
_HOME_SLICE = "_home"
_SALT = "_lane"
_PLACE = "_place"


class RunningAggregate(NamedTuple):
    """An aggregate ``fn(value)`` over the rows at least ``lag`` positions before the current row.

    ``fn`` must be able to merge its own partial results, as sum, min and max do.
    """

    fn: Callable[[Column], Column]
    value: Column
    lag: int = 0


def total(value: Column, lag: int = 0) -> RunningAggregate:
    """Define a running sum that includes ties. It is null until the first non-null value."""
    return RunningAggregate(F.sum, value, lag)


def greatest(value: Column, lag: int = 0) -> RunningAggregate:
    """Define a running maximum. For a struct starting with the position, this is the latest value."""
    return RunningAggregate(F.max, value, lag)


class Skew(NamedTuple):
    """The keys (``hot``) and slices of those keys (``flooded``) that are too large for one task."""

    hot: HotKeys
    flooded: HotKeys


def detect_skew(
    df: DataFrame, keys: Sequence[str], position: str, row_count: int | None = None
) -> Skew:
    """Detect hot keys and hot slices in one pass over a sample."""
    sliced = df.withColumn(SLICE, F.shiftright(position, SLICE_BITS))
    return Skew(*find_hot_keys_by_level(sliced, [keys, [*keys, SLICE]], row_count))


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregates: Mapping[str, RunningAggregate],
    skew: Skew | None = None,
) -> DataFrame:
    """Add running ``aggregates``, allowing any number of ties. Keys and positions must not be null.

    Pass ``skew`` if it is cheaper to detect from another DataFrame than from ``df``.
    """
    skew = skew or detect_skew(df, keys, position)
    if skew.flooded:
        return _aggregate_with_salting(df, keys, position, aggregates, skew)
    return running_over_points(df, keys, position, aggregates, skew.hot)


def running_over_points(
    points: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregates: Mapping[str, RunningAggregate],
    hot: HotKeys | None = None,
    until: str | None = None,
) -> DataFrame:
    """Add running ``aggregates`` to rows with few ties on their keys and position.

    Only the keys in ``hot`` are sliced. If omitted, all keys are, which suits a few large keys.

    ``until`` names an extra column holding the key's next position, or null for its last row.
    It requires rows to be unique by keys and position, and no aggregate may have a lag.
    """
    if until and any(aggregate.lag for aggregate in aggregates.values()):
        raise ValueError("the next position cannot be combined with a lag")
    inputs = _with_aggregate_inputs(points, aggregates)
    row_count = 0 if hot is None else hot.row_count
    if hot is not None and not hot:
        aggregated = _apply_window_aggregates(
            inputs, keys, position, aggregates, row_count
        )
        return (
            aggregated.withColumn(until, _lead(position, keys, position))
            if until
            else aggregated
        )

    is_sliced = F.lit(True) if hot is None else hot.match
    sliced = _assign_slices(inputs, is_sliced, position, aggregates)
    if until:
        return _aggregate_with_next_position(
            sliced, is_sliced, keys, position, aggregates, until, row_count
        )
    slice_inputs = sliced.filter(is_sliced & F.isnotnull(SLICE))
    combined = _union_all(sliced, _compute_carry_rows(slice_inputs, keys, aggregates))
    return _filter_home_slice_rows(
        _apply_window_aggregates(
            combined, [*keys, SLICE], position, aggregates, row_count
        )
    )


def _aggregate_with_next_position(
    sliced: DataFrame,
    is_sliced: Column,
    keys: Sequence[str],
    position: str,
    aggregates: Mapping[str, RunningAggregate],
    until: str,
    row_count: int,
) -> DataFrame:
    """Add the aggregates and next position. A slice's last row takes the latter from the carry row."""
    # Null positions sort first, so their slice must too.
    home_slice = F.when(is_sliced, F.coalesce(SLICE, F.lit(MIN_POSITION)))
    sliced = sliced.withColumns({SLICE: home_slice, _HOME_SLICE: home_slice})
    carry_rows = _compute_carry_rows(
        sliced.filter(is_sliced), keys, aggregates, F.min(position).alias(until)
    )
    combined = _union_all(
        sliced, carry_rows.withColumn(until, _lead(until, keys, SLICE))
    )

    slice_keys = [*keys, SLICE]
    all_aggregates = {**aggregates, until: greatest(F.col(until))}
    aggregated = _apply_window_aggregates(
        combined, slice_keys, position, all_aggregates, row_count
    )
    next_position = F.coalesce(_lead(position, slice_keys, position), until)
    return _filter_home_slice_rows(aggregated.withColumn(until, next_position))


def _lead(column: str, keys: Sequence[str], order_col: str) -> Column:
    return F.lead(column).over(Window.partitionBy(*keys).orderBy(order_col))


def _aggregate_with_salting(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregates: Mapping[str, RunningAggregate],
    skew: Skew,
) -> DataFrame:
    """Add the aggregates, salting the rows of hot slices.

    Values that originate or take effect in a hot slice are separated from their rows and
    pre-aggregated by position.
    """
    is_hot = skew.hot.match
    bucket_count = skew.flooded.lanes
    in_hot_slice = is_hot & skew.flooded.match
    from_hot_slice = is_hot & replace(skew.flooded, keys=(*keys, _HOME_SLICE)).match

    sliced = _assign_slices(
        _with_aggregate_inputs(df, aggregates), is_hot, position, aggregates
    )
    slice_inputs = sliced.filter(is_hot & F.isnotnull(SLICE))
    partials = _aggregate_by(
        slice_inputs.filter(in_hot_slice | from_hot_slice),
        [*keys, SLICE, position],
        aggregates,
    )
    all_salts = F.explode(F.sequence(F.lit(0), bucket_count - 1))
    replicated = _union_all(
        partials, _compute_carry_rows(slice_inputs, keys, aggregates)
    ).withColumn(_SALT, all_salts)

    hot_slice_rows = _assign_slices(df.drop(*aggregates), is_hot, position, {}).filter(
        in_hot_slice
    )
    unsalted_rows = sliced.filter(~(in_hot_slice | from_hot_slice)).withColumn(
        _SALT, F.lit(0)
    )
    combined = _union_all(
        unsalted_rows, _salt_round_robin(hot_slice_rows, bucket_count), replicated
    )
    aggregated = _apply_window_aggregates(
        combined, [*keys, SLICE, _SALT], position, aggregates, skew.hot.row_count
    )
    return _filter_home_slice_rows(aggregated)


def _assign_slices(
    df: DataFrame,
    is_sliced: Column,
    position: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Assign each row to its home slice, and each lagged value to the slice where it takes effect."""

    def slice_for_lag(lag: int) -> Column:
        effective_position = F.try_add(position, F.lit(lag)) if lag else F.col(position)
        return F.when(is_sliced, F.shiftright(effective_position, SLICE_BITS))

    with_home_slice = df.withColumn(_HOME_SLICE, slice_for_lag(0))
    lags = sorted({0} | {aggregate.lag for aggregate in aggregates.values()})
    if lags == [0]:
        return with_home_slice.withColumn(SLICE, F.col(_HOME_SLICE))
    slices = F.when(is_sliced, F.array_distinct(F.array(*map(slice_for_lag, lags))))
    return with_home_slice.withColumn(SLICE, F.explode_outer(slices)).withColumns(
        {
            name: F.when(
                F.col(SLICE).eqNullSafe(slice_for_lag(aggregate.lag)), F.col(name)
            )
            for name, aggregate in aggregates.items()
        }
    )


def _compute_carry_rows(
    slice_inputs: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    *extra_aggs: Column,
) -> DataFrame:
    """Build one row per slice aggregating all earlier slices. It has no position, so it sorts first."""
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return _aggregate_by(
        slice_inputs, [*keys, SLICE], aggregates, *extra_aggs
    ).withColumns(
        {
            name: aggregate.fn(F.col(name)).over(preceding_slices)
            for name, aggregate in aggregates.items()
        }
    )


def _salt_round_robin(df: DataFrame, bucket_count: Column) -> DataFrame:
    """Assign salts round-robin, since hashing cannot separate duplicate rows.

    Sorting keeps the assignment deterministic across task retries.
    """
    row_index = F.monotonically_increasing_id() + F.spark_partition_id()
    return df.sortWithinPartitions(*df.columns).withColumn(
        _SALT, (row_index % bucket_count).cast("int")
    )


def _union_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def _filter_home_slice_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col(_HOME_SLICE).eqNullSafe(F.col(SLICE))).drop(
        SLICE, _HOME_SLICE, _SALT
    )


def _with_aggregate_inputs(
    df: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    return df.withColumns(
        {name: aggregate.value for name, aggregate in aggregates.items()}
    )


def _aggregate_by(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    *extra_aggs: Column,
) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *(
            aggregate.fn(F.col(name)).alias(name)
            for name, aggregate in aggregates.items()
        ),
        *extra_aggs,
    )


def _apply_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregates: Mapping[str, RunningAggregate],
    row_count: int,
) -> DataFrame:
    df = repartition_by_keys(df, keys, row_count)
    if max_lag := max(aggregate.lag for aggregate in aggregates.values()):
        # Subtracting the lag from a position could overflow. Capping each gap at the maximum lag
        # keeps the values small while preserving which rows are at least a lag apart.
        position_window = Window.partitionBy(*keys).orderBy(position)
        gap = F.least(
            F.try_subtract(position, F.lag(position).over(position_window)),
            F.lit(max_lag),
        )
        df = df.withColumn(_PLACE, F.when(F.isnotnull(position), gap))
        df = df.withColumn(_PLACE, F.sum(_PLACE).over(position_window))
        position = _PLACE
    window = Window.partitionBy(*keys).orderBy(position)
    return df.withColumns(
        {
            name: fn(F.col(name)).over(
                window.rangeBetween(Window.unboundedPreceding, -lag)
            )
            for name, (fn, _, lag) in aggregates.items()
        }
    ).drop(_PLACE)
