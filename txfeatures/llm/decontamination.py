"""Detect benchmark questions in a corpus, even when their numbers, names or units were changed.

Token windows from the document templates are joined to benchmark windows by hash. Windows that
match at the same offset form an *alignment*, which is accepted if its slot bindings are consistent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfeatures.llm.batches import Batches, map_batches, slice_batches
from txfeatures.llm.corpus import (
    ROW_KEY_TYPE,
    replace_row_key_with_doc_id,
    select_keyed_texts,
    row_key,
    sanitized_text,
    with_findings,
    anti_join,
)
from txfeatures.llm.templates import Canonicaliser, TokenKind, Tokens
from txfeatures.operators.bounded import broadcast_if_small
from txfeatures.workspace import Scratch, materialize

_WINDOW_COLUMNS = "key long, position long, width int, tokens long, slots array<long>"
_MAX_COMMON_WORDS = 1_000_000
_BLOOM_BITS_PER_WINDOW = 1024
_MAX_BLOOM_BITS = 1 << 28


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds: matched windows must cover ``min_tokens`` tokens, or all of a shorter item.

    Items shorter than ``window`` form a single window. Items below ``min_item_tokens`` are ignored
    because they are too short to indicate contamination.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5


def find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``matched_tokens`` and ``reparameterised`` for each match.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Slots are consistent if equal values in
    the item are also equal in the document and distinct names remain distinct. Windows with
    unchanged values always count. Null and empty texts never match, and duplicate rows match once.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    return replace_row_key_with_doc_id(
        _find_matches_by_row(docs_df, benchmark_df, config)
    )


def summarize_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Summarize ``find_benchmark_matches`` for each row's text, including uncontaminated rows."""
    row_matches_df = with_findings(
        docs_df.select(row_key()),
        _find_matches_by_row(docs_df, benchmark_df, config),
        "row",
        "leaks",
    )
    return row_matches_df.select(
        "row.doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size(F.array_distinct("leaks.item_id")).cast("long").alias("n_items"),
        F.zeroifnull(F.array_max("leaks.matched_tokens"))
        .cast("long")
        .alias("matched_tokens"),
        F.array_contains("leaks.reparameterised", True).alias("reparameterised"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose text matches the benchmark, keeping clean rows even if they share an ID."""
    return anti_join(
        docs_df,
        row_key(),
        _find_matches_by_row(docs_df, benchmark_df, config).select("row"),
    )


def _find_matches_by_row(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Compute the result of ``find_benchmark_matches``, keyed by ``row``."""
    items_df = benchmark_df.select("item_id", sanitized_text())
    canonicaliser = Canonicaliser(_find_common_words(items_df))
    with Scratch(docs_df.sparkSession, "decontamination") as scratch:
        item_windows_df = scratch.store(
            _extract_item_windows(items_df, canonicaliser, config).distinct()
        )
        widths = [
            row.width for row in item_windows_df.select("width").distinct().collect()
        ]
        doc_windows_df = _extract_document_windows(
            select_keyed_texts(docs_df),
            canonicaliser,
            widths,
            _build_bloom_filter(item_windows_df),
        )
        doc_windows_df = doc_windows_df.select(
            "row", "key", F.struct("position", "slots").alias("seen")
        )
        window_matches_df = doc_windows_df.join(
            broadcast_if_small(item_windows_df), "key"
        )

        matched_tokens = F.size(F.array_distinct(F.flatten(F.collect_list("covered"))))
        matches_df = (
            _aggregate_alignments(window_matches_df)
            .groupBy("row", "item_id", "lower_case", "tokens")
            .agg(
                matched_tokens.alias("matched_tokens"),
                F.bool_or("changed").alias("changed"),
            )
            .filter(
                F.col("matched_tokens") >= F.least("tokens", F.lit(config.min_tokens))
            )
            .groupBy("row", "item_id")
            .agg(F.max("matched_tokens").alias("matched_tokens"), F.bool_or("changed"))
        )
        return materialize(
            matches_df.toDF(*matches_df.columns[:-1], "reparameterised"), "leaks"
        )


def _find_common_words(items_df: DataFrame) -> np.ndarray:
    """Return the hashes of the most frequent lowercase words in the benchmark."""
    canonicaliser = Canonicaliser()

    def extract_words(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            word_hashes = canonicaliser.lower_case_words(batch["text"])
            yield pa.record_batch({"word": word_hashes.view(np.int64)})

    word_counts_df = (
        map_batches(items_df, extract_words, "word long").groupBy("word").count()
    )
    top_words_df = word_counts_df.orderBy(F.desc("count"), "word").limit(
        _MAX_COMMON_WORDS
    )
    return top_words_df.toArrow()["word"].to_numpy().view(np.uint64)


def _extract_windows(
    batch: pa.RecordBatch,
    tokens: Tokens,
    width: int,
    key_filter: Callable[[np.ndarray], np.ndarray],
) -> pa.RecordBatch:
    """Return the windows selected by the ``key_filter`` mask that do not cross a text boundary."""
    keys = tokens.window_keys(width)
    starts = np.flatnonzero(key_filter(keys))
    row_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
    in_bounds = starts + width <= tokens.offsets[row_indices + 1]
    starts, row_indices = starts[in_bounds], row_indices[in_bounds]
    return pa.record_batch(
        {
            **{
                name: batch[name].take(row_indices)
                for name in batch.column_names
                if name != "text"
            },
            "key": keys[starts],
            "position": starts - tokens.offsets[row_indices],
            "width": np.full(len(starts), width, np.int32),
            "tokens": np.diff(tokens.offsets)[row_indices],
            "slots": tokens.slots(starts, width),
        }
    )


def _extract_item_windows(
    items_df: DataFrame, canonicaliser: Canonicaliser, config: MatchConfig
) -> DataFrame:
    """Extract each item's windows, both as written and lowercased to treat names as plain words."""

    def generate_windows(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            tokens = canonicaliser.tokens(batch["text"])
            lengths = np.diff(tokens.offsets)
            widths = np.minimum(lengths, config.window) * (
                lengths >= config.min_item_tokens
            )
            for width in set(widths.tolist()) - {0}:
                width_mask = np.repeat(widths == width, lengths)
                yield _extract_windows(batch, tokens, width, lambda _: width_mask)

    case_variants_df = items_df.withColumn(
        "lower_case", F.explode(F.lit([False, True]))
    )
    text = F.when(F.col("lower_case"), F.lower("text")).otherwise(F.col("text"))
    item_id_type = items_df.schema["item_id"].dataType.simpleString()
    schema = f"item_id {item_id_type}, lower_case boolean, {_WINDOW_COLUMNS}"
    return map_batches(
        case_variants_df.withColumn("text", text), generate_windows, schema
    )


def _build_bloom_filter(windows_df: DataFrame) -> np.ndarray:
    """Build a size-capped, single-hash Bloom filter over the window keys."""
    num_bits = min(
        1 << (windows_df.count() * _BLOOM_BITS_PER_WINDOW + 64).bit_length(),
        _MAX_BLOOM_BITS,
    )
    bit_index = F.col("key").bitwiseAND(num_bits - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitset_words = windows_df.groupBy(F.shiftright(bit_index, 6).alias("at")).agg(
        F.bit_or(bit_mask).alias("flags")
    )
    bitset_words = bitset_words.toArrow()
    bloom_filter = np.zeros(num_bits // 64, "<i8")
    bloom_filter[bitset_words["at"].to_numpy()] = bitset_words["flags"].to_numpy()
    return bloom_filter.view(np.uint8)


def _extract_document_windows(
    texts_df: DataFrame,
    canonicaliser: Canonicaliser,
    widths: Sequence[int],
    bloom_filter: np.ndarray,
) -> DataFrame:
    """Hash every document window, applying the Bloom filter map-side to emit only candidates."""

    def might_contain(keys: np.ndarray) -> np.ndarray:
        filter_bytes = bloom_filter.take((keys >> 3) & (len(bloom_filter) - 1))
        return (filter_bytes >> (keys.astype(np.uint8) & 7) & 1).view(bool)

    def generate_windows(batches: Batches) -> Batches:
        for batch in batches:
            window_batches = []
            for batch_slice in slice_batches([batch], "text"):
                tokens = canonicaliser.tokens(batch_slice["text"])
                window_batches += [
                    _extract_windows(batch_slice, tokens, width, might_contain)
                    for width in widths
                ]
            if window_batches:
                yield pa.concat_batches(window_batches)

    return map_batches(
        texts_df, generate_windows, f"row {ROW_KEY_TYPE}, {_WINDOW_COLUMNS}"
    )


def _aggregate_alignments(window_matches_df: DataFrame) -> DataFrame:
    """Per alignment, find positions ``covered`` by accepted windows and whether slots ``changed``."""
    span = F.sequence("position", F.col("position") + F.col("width") - 1)
    bindings = F.zip_with(
        "slots",
        "seen.slots",
        lambda item_slot, doc_slot: F.struct(
            item_slot.alias("was"), doc_slot.alias("now")
        ),
    )
    is_unchanged = F.col("slots") == F.col("seen.slots")

    def collect_union(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(arrays)))

    offset = (F.col("seen.position") - F.col("position")).alias("shift")
    alignments_df = window_matches_df.groupBy(
        "row", "item_id", "lower_case", "tokens", offset
    ).agg(
        collect_union(bindings).alias("bindings"),
        collect_union(span).alias("matched"),
        collect_union(F.when(is_unchanged, span)).alias("unchanged"),
        F.bool_or(~is_unchanged).alias("changed"),
    )

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    name_bindings = F.filter(
        "bindings", lambda binding: binding["was"].bitwiseAND(3) == int(TokenKind.NAME)
    )
    is_consistent = all_distinct(F.col("bindings.was")) & all_distinct(
        name_bindings["now"]
    )
    covered_positions = F.when(is_consistent, F.col("matched")).otherwise(
        F.col("unchanged")
    )
    return alignments_df.withColumns(
        {"covered": covered_positions, "changed": is_consistent & F.col("changed")}
    )
