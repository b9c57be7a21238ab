"""Sort-based exact text deduplication using only DataFrame functions.

Sampled boundaries range-partition the corpus into roughly equal parts. Spark sorts each range,
spilling if needed, and each text is compared in full with the previous one. Boundary keys end in a
document ID, so a skewed duplicate group is split into many runs whose first rows are compared later.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txfeatures.llm.corpus import (
    WHITESPACE,
    replace_row_key_with_doc_id,
    select_keyed_texts,
    row_key,
    make_unique_column_name,
    anti_join,
)
from txfeatures.operators.bounded import broadcast_if_small
from txfeatures.session import shuffle_partitions
from txfeatures.workspace import materialize

_RANGES_PER_PARTITION = 8
_SAMPLES_PER_RANGE = 8
_MAX_RANGES = 100_000
_RANGE_BOUNDARY_BYTES = 16


def find_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Map every row to the document retained for its duplicate group.

    Texts are compared after collapsing each run of ASCII whitespace to a single space. Returns
    ``doc_id``, ``keep_id`` (the group's smallest ID), ``group_size``, ``kept`` and the
    ``text_sha256`` of the normalized text. Null and empty texts form one group. Repeated rows are
    ordinary duplicates, so exactly one row per group is ``kept``. Null IDs sort first.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    return replace_row_key_with_doc_id(_find_duplicates_by_row(docs_df))


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the full rows kept by ``find_exact_duplicates``: one per text, even if IDs repeat."""
    duplicates_by_key = (
        _find_duplicates_by_row(docs_df).filter(F.col("group_size") > 1).groupBy("row")
    )
    keep_flags_df = duplicates_by_key.agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
    )
    duplicate_keys_df = materialize(keep_flags_df.filter(~F.col("all_stay")), "copies")
    retained_df = anti_join(docs_df, row_key(), duplicate_keys_df.select("row"))

    join_key = make_unique_column_name("row", docs_df)
    repeated_keys_df = duplicate_keys_df.filter("one_stays").select(
        F.col("row").alias(join_key)
    )
    if repeated_keys_df.isEmpty():
        return retained_df
    repeated_rows_df = docs_df.withColumn(join_key, row_key()).join(
        broadcast_if_small(repeated_keys_df), join_key, "left_semi"
    )
    return retained_df.union(repeated_rows_df.dropDuplicates([join_key]).drop(join_key))


def _find_duplicates_by_row(docs_df: DataFrame) -> DataFrame:
    """Compute the result of ``find_exact_duplicates``, keyed by ``row``."""
    runs_df = materialize(
        _assign_run_ids(
            _normalize_with_sort_key(docs_df), _sample_range_boundaries(docs_df)
        ),
        "sorted-runs",
    )
    run_sizes_df = runs_df.groupBy("range", "run").agg(F.count("*").alias("run_size"))

    boundary_runs_df = runs_df.filter(F.col("cut_content").isNotNull())
    content_window = Window.partitionBy("cut_content")
    merged_runs_df = boundary_runs_df.join(run_sizes_df, ["range", "run"]).select(
        "range",
        "run",
        F.min_by("run_id", "range").over(content_window).alias("merged_id"),
        F.sum("run_size").over(content_window).alias("merged_size"),
        (F.col("range") > F.min("range").over(content_window)).alias("continues"),
    )
    is_continuation = F.coalesce("continues", F.lit(False))
    return runs_df.join(
        run_sizes_df.join(merged_runs_df, ["range", "run"], "left"), ["range", "run"]
    ).select(
        "row",
        F.when(is_continuation, F.col("merged_id"))
        .otherwise(F.col("run_id"))
        .alias("keep_id"),
        F.coalesce("merged_size", "run_size").alias("group_size"),
        (F.col("opens") & ~is_continuation).alias("kept"),
        "text_sha256",
    )


def _normalize_with_sort_key(docs_df: DataFrame) -> DataFrame:
    """Normalize each text and add a short sort key that groups equal texts, ordered by ID."""
    content = F.regexp_replace("text", f"[{WHITESPACE}]+", " ").cast("binary")
    unsigned_id = F.lpad(F.hex(F.col("row.doc_id").bitwiseXOR(-(2**63))), 16, "0")
    prefix = F.rpad(
        F.hex(F.substring("content", 1, _RANGE_BOUNDARY_BYTES)),
        2 * _RANGE_BOUNDARY_BYTES,
        "0",
    )
    return (
        select_keyed_texts(docs_df)
        .select("row", content.alias("content"))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("text_key", F.concat(prefix, "text_sha256"))
        .withColumn("key", F.concat_ws("", "text_key", unsigned_id))
    )


def _sample_range_boundaries(docs_df: DataFrame) -> list[str]:
    """Return evenly spaced sort keys from a sample. They affect load balancing, never results."""
    num_ranges = min(
        shuffle_partitions(docs_df.sparkSession) * _RANGES_PER_PARTITION, _MAX_RANGES
    )
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    sample_df = docs_df.sample(min(1.0, sample_size / max(docs_df.count(), 1)), seed=0)
    keys = sorted(
        row.key for row in _normalize_with_sort_key(sample_df).select("key").collect()
    )
    return keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _find_range_index(key: Column, boundaries: Column, num_boundaries: int) -> Column:
    """Count the boundaries less than or equal to ``key`` using binary search."""
    steps = [1 << bit for bit in reversed(range(max(num_boundaries, 1).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _assign_run_ids(normalized_df: DataFrame, boundaries: list[str]) -> DataFrame:
    """Number the runs of equal texts in each range. Only runs at a boundary retain their text."""
    boundary_array = F.split(F.lit(",".join(boundaries)), ",")
    ranged_df = normalized_df.withColumn(
        "range", _find_range_index(F.col("key"), boundary_array, len(boundaries))
    )
    lower_bound, upper_bound = (
        F.get(boundary_array, F.col("range") - offset) for offset in (1, 0)
    )
    is_at_boundary = lower_bound.startswith(F.col("text_key")) | upper_bound.startswith(
        F.col("text_key")
    )
    flagged_df = ranged_df.select(
        "range", "content", "row", "text_sha256", is_at_boundary.alias("cut")
    )

    range_window = Window.partitionBy("range").orderBy("content", "row")
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_run_start = ~F.lag("content").over(range_window).eqNullSafe(F.col("content"))
    compared_df = flagged_df.withColumn("opens", is_run_start).withColumn(
        "cut_content", F.when(F.col("opens") & F.col("cut"), F.col("content"))
    )
    run_start_key = F.last(F.when(F.col("opens"), F.col("row")), ignorenulls=True)
    return compared_df.select(
        "row",
        "text_sha256",
        "range",
        "opens",
        "cut_content",
        F.count_if("opens").over(running_window).alias("run"),
        run_start_key.over(running_window)["doc_id"].alias("run_id"),
    )
