"""PII detection by bootstrapping from identifiers matched by fixed rules.

These *seeds* are used to score the lexical patterns around them. A pattern that mostly surrounds
one kind of identifier propagates that label to its other matches, for a few iterations over the
pattern-instance graph. For example, "call me on <>" finds numbers in formats that no rule covers.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfeatures.llm.batches import Batches, map_batches
from txfeatures.llm.corpus import (
    ROW_KEY_TYPE,
    replace_row_key_with_doc_id,
    select_keyed_texts,
    row_key,
    with_findings,
)
from txfeatures.llm.identifiers import PII_KINDS, find_mentions, patterns
from txfeatures.operators.skew import find_hot_keys, lookup_join
from txfeatures.workspace import Scratch, materialize

_MENTION_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping settings. A pattern's confidence in a kind is the summed confidence of its
    distinct instances divided by (instance count + ``doubt``), where ``doubt`` is a smoothing term.
    Patterns that reach ``min_confidence`` propagate their confidence to their other instances.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    doubt: float = 2.0


def personal_data_spans(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return PII spans: ``doc_id``, ``start``, ``end``, ``kind``, ``confidence`` and ``by_rule``.

    Offsets are in code points and ``end`` is exclusive. Rules match emails, IPv4 addresses, card
    numbers and international phone numbers; their spans are always kept and may overlap across
    kinds. ``seeds`` adds known identifiers of any ``kind`` by ``value``. Once detected, an
    identifier is flagged wherever it occurs. Duplicate texts add no evidence, and duplicate rows
    produce duplicate spans. Null and empty texts have no spans. Ties between equally likely kinds
    go to the name that sorts last.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    return replace_row_key_with_doc_id(_find_spans(docs, seeds, config))


def find_personal_data(docs: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id`` and an array of the ``personal_data_spans`` in its text."""
    return replace_row_key_with_doc_id(
        _with_spans(docs.select(row_key()), _find_spans(docs, **options))
    )


def redact_personal_data(docs: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, with spans replaced by tags such as ``[EMAIL]``.

    Spans apply only to the text they were found in, even if its id is null or shared.
    """

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring("text", acc["end"] + 1, span["start"] - acc["end"])
        segment = F.concat(
            preceding_text, F.lit("["), F.upper(span["kind"]), F.lit("]")
        )
        parts = F.array_append(
            acc["parts"], F.when(span["start"] >= acc["end"], segment)
        )
        return F.struct(
            parts.alias("parts"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    def finish(acc: Column) -> Column:
        return F.concat(
            F.array_join(acc["parts"], ""), F.substr("text", acc["end"] + 1)
        )

    initial = F.struct(
        F.array().cast("array<string>").alias("parts"), F.lit(0).alias("end")
    )
    annotated = _with_spans(select_keyed_texts(docs), _find_spans(docs, **options))
    return annotated.select(
        "row.doc_id", F.aggregate("spans", initial, redact_span, finish).alias("text")
    )


def _find_spans(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Compute ``personal_data_spans``, keyed by ``row``."""
    with Scratch(docs.sparkSession, "personal-data") as scratch:
        mentions = scratch.store(_extract_mentions(docs))
        rule_matches = mentions.filter(F.col("kind").isNotNull())
        all_seeds = rule_matches.select("instance", "kind")
        if seeds is not None:
            all_seeds = all_seeds.union(
                seeds.select(F.xxhash64("value"), "kind").dropna()
            )
        all_seeds = all_seeds.groupBy("instance").agg(F.min("kind").alias("kind"))
        all_seeds = all_seeds.withColumn("confidence", F.lit(1.0))

        instances = _bootstrap_instances(mentions, all_seeds, config, scratch)
        candidates = mentions.filter(F.col("kind").isNull()).drop("kind")
        discovered = lookup_join(candidates, instances, ["instance"], "inner")
        span_cols = ("row", "start", "end", "kind")
        spans = discovered.select(
            *span_cols, "confidence", F.lit(False).alias("by_rule")
        )
        return materialize(
            spans.union(rule_matches.select(*span_cols, F.lit(1.0), F.lit(True))),
            "spans",
        )


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``spans`` array to each row, sorted by start and then kind; empty for a null text."""
    rank = F.array_position(F.lit(list(PII_KINDS)), F.col("kind")).alias("rank")
    ranked = spans.select("row", "start", rank, "end", "kind", "confidence", "by_rule")
    annotated = with_findings(docs, ranked, "row", "spans")
    return annotated.withColumn(
        "spans", F.transform("spans", lambda span: span.dropFields("rank"))
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract mentions and their ``patterns``, keeping only a hash of each value (``instance``)."""
    fields = {
        "row": pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}),
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "value": pa.string(),
        "patterns": pa.list_(pa.string()),
    }

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))

    def extract(batches: Batches) -> Batches:
        rows = []
        for batch in batches:
            for key, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
                for mention in find_mentions(text):
                    rows.append(
                        (
                            key,
                            *mention,
                            text[mention.start : mention.end],
                            patterns(text, mention),
                        )
                    )
                    if len(rows) == _MENTION_BATCH_SIZE:
                        yield to_record_batch(rows)
                        rows = []
        yield to_record_batch(rows)

    mention_schema = (
        "start int, end int, kind string, value string, patterns array<string>"
    )
    mentions = map_batches(
        select_keyed_texts(docs), extract, f"row {ROW_KEY_TYPE}, {mention_schema}"
    )
    pattern_hashes = F.transform("patterns", lambda pattern: F.xxhash64(pattern))
    hashed_cols = {"instance": F.xxhash64("value"), "patterns": pattern_hashes}
    return mentions.withColumns(hashed_cols).drop("value")


def _bootstrap_instances(
    mentions: DataFrame, seeds: DataFrame, config: BootstrapConfig, scratch: Scratch
) -> DataFrame:
    """Expand the seeds by label propagation; return ``instance``, ``kind`` and ``confidence``."""
    edges = mentions.select(F.explode("patterns").alias("pattern"), "instance")
    edges = scratch.store(edges.distinct())
    hot_patterns, hot_instances = (find_hot_keys(edges, [key]) for key in edges.columns)
    best = F.max(F.struct("confidence", "kind")).alias("best")

    instances = seeds = scratch.store(seeds)
    for _ in range(config.iterations):
        votes = lookup_join(edges, instances, ["instance"], "left", hot_instances)
        support = votes.groupBy("pattern", "kind").agg(
            F.sum("confidence").alias("confidence"), F.count("*").alias("instances")
        )
        scored = support.groupBy("pattern").agg(
            best, F.sum("instances").alias("instances")
        )
        confidence = F.col("best.confidence") / (F.col("instances") + config.doubt)
        trusted_patterns = scored.select(
            "pattern", "best.kind", confidence.alias("confidence")
        )
        trusted_patterns = scratch.store(
            trusted_patterns.filter(F.col("confidence") >= config.min_confidence)
        )

        propagated = lookup_join(
            edges, trusted_patterns, ["pattern"], "inner", hot_patterns
        ).drop("pattern")
        expanded = seeds.unionByName(propagated).groupBy("instance").agg(best)
        previous = instances
        instances = scratch.store(expanded.select("instance", "best.*"))
        if instances.count() == previous.count():
            break
    return instances
