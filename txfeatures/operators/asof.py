"""Point-in-time (as-of) joins that aggregate a key's facts up to each probe row's time."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.operators.running import RunningAggregate, add_running_aggregates

_PROBE = "_probe"


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add to each probe row the ``aggregates`` of facts with matching keys at or before its position.

    Both sides must use the same key and position column names. They are unioned and processed in
    one ordered pass, which avoids joining probes to individual facts. The aggregates are null if
    no fact matches, or if the probe has a null key or position.
    """
    join_cols = [*keys, position]
    has_null = reduce(or_, (F.col(name).isNull() for name in join_cols))
    fact_values = facts.filter(~has_null).select(
        *join_cols,
        *(aggregate.value.alias(name) for name, aggregate in aggregates.items())
    )
    valid_probes = probes.filter(~has_null).withColumn(_PROBE, F.lit(True))
    combined = valid_probes.unionByName(fact_values, allowMissingColumns=True)
    column_aggregates = {
        name: aggregate._replace(value=F.col(name))
        for name, aggregate in aggregates.items()
    }
    enriched_probes = add_running_aggregates(
        combined, keys, position, column_aggregates
    ).filter(_PROBE)
    return enriched_probes.drop(_PROBE).unionByName(
        probes.filter(has_null), allowMissingColumns=True
    )
