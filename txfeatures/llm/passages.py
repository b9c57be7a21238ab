"""Exact substring deduplication using suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so suffixes are partitioned. Each
window of ``length`` bytes selects a content-defined *anchor* (a minimizer), so identical windows
have identical anchors. Adjacent windows with the same anchor form a *chunk*. Chunks are
partitioned by anchor, and each task sorts its suffixes and compares adjacent ones.

Only chunks whose anchor occurs more than once are shuffled, and they are deduplicated first. No
matches are lost: a window with a unique anchor is itself unique.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txfeatures.llm.batches import (
    SLICE_BYTES,
    Batches,
    flatten_bytes,
    map_batches,
    concat_ranges,
    find_run_starts,
    slice_batches,
    align_batches_to_groups,
)
from txfeatures.llm.corpus import (
    replace_row_key_with_doc_id,
    row_key,
    sanitized_text,
    with_findings,
)
from txfeatures.llm.hashing import (
    GOLDEN_GAMMA,
    keep_first_bytes,
    sliding_uint64,
    hash_spans,
)
from txfeatures.llm.suffixes import find_repeated_starts
from txfeatures.operators.bounded import broadcast_if_small
from txfeatures.operators.skew import lookup_join
from txfeatures.workspace import Scratch, materialize

_POSITION_BITS = np.uint64(24)
_MAX_CHUNK_WINDOWS = 1024
_SORT_BATCH_BYTES = 1 << 19
_TASK_BYTES = 4 << 20


def repeated_spans(
    docs: DataFrame, length: int = 400, task_bytes: int = _TASK_BYTES
) -> DataFrame:
    """Find the maximal spans covered by substrings of ``length`` bytes that occur more than once.

    Returns ``doc_id``, ``start`` and ``end`` (exclusive), in UTF-8 bytes. Occurrences may overlap
    or be in the same document, but never cross documents. Null, empty and shorter texts have no
    spans. A duplicate row counts as a repeat of its whole text. ``task_bytes`` limits the input
    size of one suffix array and does not affect the result.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    return replace_row_key_with_doc_id(
        _find_spans(_encode_texts(docs), length, task_bytes)
    )


def remove_repeated_passages(
    docs: DataFrame, length: int = 400, **options
) -> DataFrame:
    """Remove all ``repeated_spans`` from every row, including first occurrences.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` and the remaining bytes as ``kept``.
    ``kept`` is binary because a span boundary may split a character. Spans apply only to the text
    they were found in, even if its id is null or shared with another text.
    """
    texts = _encode_texts(docs)
    annotated = replace_row_key_with_doc_id(
        with_findings(texts, _find_spans(texts, length, **options), "row", "spans")
    )
    size = F.length("bytes")

    def slice_bytes(begin: Column, end: Column) -> Column:
        return F.substring("bytes", begin + 1, end - begin).cast("string")

    gap_starts = F.array_prepend("spans.end", 0)
    gap_ends = F.array_append("spans.start", size)
    kept_bytes = F.array_join(F.zip_with(gap_starts, gap_ends, slice_bytes), "").cast(
        "binary"
    )
    return annotated.select(
        "doc_id", size.cast("long").alias("n_bytes"), "spans", kept_bytes.alias("kept")
    )


def _encode_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), sanitized_text().cast("binary").alias("bytes"))


def _find_spans(
    texts: DataFrame, length: int, task_bytes: int = _TASK_BYTES
) -> DataFrame:
    """Compute ``repeated_spans``, keyed by ``row``."""
    texts = texts.withColumnRenamed("row", "owner")
    with Scratch(texts.sparkSession, "passages") as scratch:
        windows = _find_repeated_windows(
            texts, length, max(length * 2 // 3, 1), task_bytes, scratch
        )
        end = F.col("start") + F.col("windows") + (length - 1)
        spans = windows.select(F.col("owner").alias("row"), "start", end.alias("end"))
        return materialize(_merge_spans(spans), "repeated-spans")


def _find_repeated_windows(
    texts: DataFrame, length: int, search_width: int, task_bytes: int, scratch: Scratch
) -> DataFrame:
    """Find runs of repeated windows in the ``bytes`` of each ``owner``: ``start`` and ``windows``.

    An anchor starts within the first ``search_width`` bytes of its window. Chunks of an anchor too
    hot for one task are split recursively with a smaller width, which gives longer, rarer anchors.
    """
    chunks = scratch.store(_split_into_chunks(texts, length, search_width))
    anchor_counts = chunks.groupBy("anchor").agg(F.sum("sightings").alias("sightings"))
    repeated_anchors = anchor_counts.filter(F.col("sightings") > 1).select("anchor")
    candidates = scratch.store(
        lookup_join(chunks.drop("sightings"), repeated_anchors, ["anchor"], "left_semi")
    )
    distinct_chunks = candidates.groupBy("anchor", "digest", "windows").agg(
        F.count("*").alias("copies"), F.min(F.struct("owner", "start")).alias("first")
    )
    size = (F.col("windows") + (length - 1)).alias("size")
    distinct_chunks = scratch.store(
        distinct_chunks.select("*", "first.*", size).drop("first")
    )

    bytes_per_anchor = distinct_chunks.groupBy("anchor").agg(
        F.sum("size").alias("load")
    )
    hot_anchors = bytes_per_anchor.filter(F.col("load") > task_bytes).select("anchor")
    chunk_data = _with_chunk_bytes(distinct_chunks, texts)
    repeats = distinct_chunks.filter(F.col("copies") > 1).select(
        "digest", F.lit(0), "windows"
    )
    if search_width > 1 and not hot_anchors.isEmpty():
        chunk_data = scratch.store(chunk_data)
        hot_anchors = broadcast_if_small(scratch.store(hot_anchors))
        hot_chunks = chunk_data.join(hot_anchors, "anchor").select(
            F.col("digest").alias("owner"), "bytes"
        )
        repeats = repeats.union(
            _find_repeated_windows(
                hot_chunks, length, -(-search_width // 4), task_bytes, scratch
            )
        )
        chunk_data = chunk_data.join(hot_anchors, "anchor", "left_anti")
    repeats = repeats.union(_find_repeats_by_suffix_array(chunk_data, length)).toDF(
        "digest", "offset", "windows"
    )

    occurrences = lookup_join(
        candidates.drop("windows"), scratch.store(repeats), ["digest"], "inner"
    )
    return occurrences.select(
        "owner", (F.col("start") + F.col("offset")).alias("start"), "windows"
    )


def _split_into_chunks(texts: DataFrame, length: int, search_width: int) -> DataFrame:
    """Return each chunk's position, ``anchor`` hash and 128-bit content ``digest``."""

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = flatten_bytes(batch["bytes"])
            view = memoryview(data)
            runs = _iter_anchored_runs(data, offsets, length, search_width)
            for rows, starts, window_counts, anchors, anchor_counts in runs:
                bounds = zip(
                    starts.tolist(), (starts + window_counts + length - 1).tolist()
                )
                digests = [
                    xxhash.xxh3_128_digest(view[begin:end]) for begin, end in bounds
                ]
                yield pa.record_batch(
                    {
                        "owner": batch["owner"].take(rows),
                        "start": (starts - offsets[rows]).astype(np.int32),
                        "windows": window_counts.astype(np.int32),
                        "anchor": anchors.view(np.int64),
                        "sightings": anchor_counts.astype(np.int32),
                        "digest": pa.array(digests, pa.binary()),
                    }
                )

    owner_type = texts.schema["owner"].dataType.simpleString()
    schema = f"owner {owner_type}, start int, windows int, anchor long, sightings int, digest binary"
    return map_batches(texts, split_batches, schema)


def _iter_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, search_width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per slice, each chunk's row, start, window count, anchor and anchor occurrences."""
    anchor_length = length - search_width + 1
    text_bounds = np.concatenate([offsets, offsets - length + 1])
    for begin in range(0, len(data) - length + 1, SLICE_BYTES):
        data_slice = data[begin : begin + SLICE_BYTES + length - 1]
        num_windows = len(data_slice) - length + 1
        minimizers = _find_minimizers(
            data_slice, num_windows, search_width, anchor_length
        )

        bounds = text_bounds - begin
        starts = np.union1d(
            find_run_starts(minimizers), bounds[(bounds > 0) & (bounds < num_windows)]
        )
        window_counts = np.diff(starts, append=num_windows)
        rows = np.searchsorted(offsets, begin + starts, "right") - 1
        in_bounds = begin + starts + length <= offsets[rows + 1]
        if in_bounds.any():
            rows = rows[in_bounds]
            starts = starts[in_bounds]
            window_counts = window_counts[in_bounds]
            anchors = hash_spans(
                data_slice, minimizers[starts], np.full(len(starts), anchor_length)
            )
            # Periodic text produces consecutive runs with the same anchor, so merge them.
            first_indices = find_run_starts(rows, anchors)
            run_start = np.repeat(
                starts[first_indices], np.diff(first_indices, append=len(starts))
            )
            first_indices = find_run_starts(
                run_start, (starts - run_start) // _MAX_CHUNK_WINDOWS
            )
            window_counts = np.add.reduceat(window_counts, first_indices)
            anchor_counts = np.diff(first_indices, append=len(starts))
            yield rows[first_indices], begin + starts[
                first_indices
            ], window_counts, anchors[first_indices], anchor_counts


def _find_minimizers(
    data: np.ndarray, num_windows: int, search_width: int, anchor_length: int
) -> np.ndarray:
    """Return the leftmost minimum-hash position in each window's first ``search_width`` bytes."""
    ranks = keep_first_bytes(
        sliding_uint64(data)[: num_windows + search_width - 1], anchor_length
    )
    ranks *= GOLDEN_GAMMA
    position_mask = (1 << _POSITION_BITS) - 1
    ranks &= ~position_mask
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    current_width = 1
    while current_width < search_width:
        step = min(current_width, search_width - current_width)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        current_width += step
    return (ranks & position_mask).view(np.int64)


def _with_chunk_bytes(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each chunk's bytes from its text. Only texts that contain a chunk are shuffled."""
    owners = broadcast_if_small(chunks.select("owner").distinct())
    chunks_by_owner = chunks.groupBy("owner").agg(
        F.collect_list(F.struct("anchor", "digest", "start", "size")).alias("pieces")
    )
    texts_with_chunks = texts.join(owners, "owner", "left_semi").join(
        chunks_by_owner, "owner"
    )

    def extract_chunk(chunk: Column) -> Column:
        content = F.substring("bytes", chunk["start"] + 1, chunk["size"]).alias("bytes")
        return F.struct(
            chunk["anchor"].alias("anchor"), chunk["digest"].alias("digest"), content
        )

    return texts_with_chunks.select(F.inline(F.transform("pieces", extract_chunk)))


def _find_repeats_by_suffix_array(chunks: DataFrame, length: int) -> DataFrame:
    """Find runs of repeated windows in each chunk by comparing adjacent suffix array entries."""

    def find_repeats(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(
            slice_batches(batches, "bytes", _SORT_BATCH_BYTES), ["anchor"]
        ):
            data, offsets = flatten_bytes(batch["bytes"])
            starts = concat_ranges(
                offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0)
            )
            repeat_starts = find_repeated_starts(data, starts, length)
            rows = np.searchsorted(offsets, repeat_starts, "right") - 1
            first_indices = find_run_starts(
                rows, repeat_starts - np.arange(len(repeat_starts))
            )
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(rows[first_indices]),
                    "offset": (
                        repeat_starts[first_indices] - offsets[rows[first_indices]]
                    ).astype(np.int32),
                    "windows": np.diff(first_indices, append=len(repeat_starts)).astype(
                        np.int32
                    ),
                }
            )

    by_anchor = chunks.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(
        by_anchor, find_repeats, "digest binary, offset int, windows int"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each document."""
    span_window = Window.partitionBy("row").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = spans.withColumn("after_gap", F.col("start") > previous_max_end)
    with_run_ids = with_gap_flags.withColumn(
        "run", F.count_if("after_gap").over(span_window)
    )
    grouped = with_run_ids.groupBy("row", "run")
    return grouped.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )
