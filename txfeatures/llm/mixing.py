"""Weighted source mixing by hash-threshold sampling, using only DataFrame functions.

Each document gets a deterministic sampling hash (the ``lot`` column) from its id. A source
contributes as many full epochs as fit its target, plus the documents whose hash is below a
threshold. The threshold comes from histograms of word counts by hash, so documents are never
sorted, and a larger budget always selects a superset of what a smaller one selects.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txfeatures.llm.corpus import (
    WHITESPACE,
    doc_id,
    null_safe_join,
    make_unique_column_name,
    sanitized_text,
)
from txfeatures.operators.bounded import broadcast_if_small
from txfeatures.workspace import IterationMaterializer, materialize

_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 10


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` in words, so texts are read once.

    A null text has size 0, and null is a valid source. Duplicate rows are counted separately.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    word_count = F.regexp_count(sanitized_text(), F.lit(f"[^{WHITESPACE}]+")).cast(
        "long"
    )
    return materialize(
        docs.select(doc_id(), "source", word_count.alias("size")), "sizes"
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted ascending with null last."""
    source_order = F.asc_nulls_last("source")
    sources = sizes.select("source").distinct().repartitionByRange(source_order)
    sources = materialize(sources.withColumn("part", F.spark_partition_id()), "sources")
    counts = dict(sources.groupBy("part").count().collect())
    partition_ids = range(max(counts, default=0))
    offsets = list(
        itertools.accumulate((counts.get(pid, 0) for pid in partition_ids), initial=0)
    )
    local_index = (
        F.row_number().over(Window.partitionBy("part").orderBy(source_order)) - 1
    )
    weight_index = ((F.get(F.lit(offsets), "part") + local_index) % len(weights)).cast(
        "int"
    )
    return sources.select(
        "source", F.get(F.lit(list(map(float, weights))), weight_index).alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate ``share`` times the total word count; return ``source``, ``source_size``, ``target``.

    Targets are capped at ``max_epochs`` times the source size. The excess is redistributed by
    ``weight`` until none exceeds its cap or all are capped. Sources without a positive weight get 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        null_safe_join(totals, weights, "source", "left"), "source-sizes"
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)

    scale, capped_count = 0.0, None
    while True:
        is_capped = weight * scale > cap
        remaining_budget = share * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        state = sources.agg(
            F.count_if(is_capped).alias("filled"),
            remaining_budget.alias("rest"),
            F.sum(F.when(~is_capped, weight)).alias("weight"),
        ).first()
        if state.filled == capped_count or not state.weight:
            break
        scale = max(scale, state.rest / state.weight)
        capped_count = state.filled
    return sources.select(
        "source", "source_size", F.least(weight * scale, cap).alias("target")
    )


def build_mixing_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each target's number of full ``epochs`` and the hash ``threshold`` for the remainder.

    The sampled word count is within half a document of the target. A source may have several
    targets, distinguished by additional columns; their samples are nested.
    """
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    materializer = IterationMaterializer(sizes.sparkSession, "thresholds")
    boundaries = materializer.store(
        targets.select(
            "source",
            F.struct(*targets.columns, epochs.alias("epochs")).alias("goal"),
            F.lit(0).cast("long").alias("bucket"),
            F.col("source_size").alias("words"),
            (F.col("target") - epochs * F.col("source_size")).alias("missing"),
        )
    )
    hashed_docs = sizes.filter(F.col("size") > 0).select(
        "source", "size", _sampling_hash().alias("lot")
    )
    for shift in range(_SAMPLING_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundaries = materializer.store(
            _refine_boundary_buckets(hashed_docs, boundaries, shift)
        )
        if boundaries.filter(F.col("lowest") < F.col("highest")).isEmpty():
            break
    round_up = (2 * F.col("missing") > F.col("words")).cast("long")
    has_remainder = F.expr("goal.target > goal.epochs * goal.source_size")
    threshold = F.when(has_remainder, F.col("lowest") + round_up).otherwise(0)
    plan = boundaries.select("goal.*", threshold.alias("threshold"))
    empty_sources = targets.filter(F.col("source_size") == 0).select(
        "*", F.lit(0), F.lit(0)
    )
    return plan.union(empty_sources)


def count_sampled_words(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Join ``sizes`` to ``plan`` on source, adding each row's ``copies`` and words ``taken``."""
    joined = null_safe_join(sizes, broadcast_if_small(plan), "source")
    copies = _copy_count(F.col("epochs"), F.col("threshold"))
    return joined.withColumns({"copies": copies, "taken": copies * F.col("size")})


def mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus: each row repeated according to ``plan``, with a 0-based ``epoch``.

    Duplicate rows have the same hash and are sampled identically. If ``docs`` already has an
    ``epoch`` column, underscores are added to the name of the new column.
    """
    rule_col = make_unique_column_name("rule", docs)
    epoch_col = make_unique_column_name("epoch", docs)
    rules = plan.select("source", F.struct("epochs", "threshold").alias(rule_col))
    copies = _copy_count(F.col(rule_col)["epochs"], F.col(rule_col)["threshold"])
    sampled = null_safe_join(docs, broadcast_if_small(rules), "source").filter(
        copies > 0
    )
    return sampled.withColumn(
        epoch_col, F.explode(F.sequence(F.lit(0), copies - 1))
    ).drop(rule_col)


def _sampling_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id()), 64 - _SAMPLING_HASH_BITS)


def _copy_count(epochs: Column, threshold: Column) -> Column:
    return epochs + (_sampling_hash() < threshold).cast("long")


def _refine_boundary_buckets(
    hashed_docs: DataFrame, boundaries: DataFrame, shift: int
) -> DataFrame:
    """Narrow each boundary bucket to the sub-bucket where cumulative words cross the target."""
    candidates = null_safe_join(
        hashed_docs, broadcast_if_small(boundaries), "source"
    ).filter(F.shiftright("lot", shift + _BUCKET_BITS) == F.col("bucket"))
    histogram = candidates.groupBy(
        "source", "goal", "missing", F.shiftright("lot", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("lot").alias("lowest"),
        F.max("lot").alias("highest"),
    )
    bucket_window = Window.partitionBy("goal").orderBy("bucket")
    preceding_words = F.sum("words").over(bucket_window) - F.col("words")
    remainders = histogram.withColumn(
        "missing", F.greatest("missing", F.lit(0.0)) - preceding_words
    )
    return remainders.filter(
        (F.col("missing") >= 0) & (F.col("missing") < F.col("words"))
    )
