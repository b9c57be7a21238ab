"""Queries that run each operator with production settings on the full tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.llm import (
    decontamination,
    exact,
    forest,
    language,
    lines,
    mixing,
    passages,
    personal_data,
)
from txfeatures.llm.corpus import read_table
from txfeatures.llm.identifiers import PII_KINDS

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different values."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.summarize_contamination(docs, benchmark)


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from every document."""
    return lines.remove_duplicate_lines(read_table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix 1.5 times the size of the corpus."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    sampled = mixing.count_sampled_words(sizes, build_standard_mixing_plan(sizes))
    return sampled.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def build_standard_mixing_plan(sizes: DataFrame) -> DataFrame:
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.build_mixing_plan(
        sizes, mixing.compute_source_targets(sizes, weights, MIX_SHARE, MAX_EPOCHS)
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's rule matches, plus a list of all its spans."""

    def format_spans(spans: Column | str) -> Column:
        fields = ("kind", "start", "end")
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        )
        return F.array_join(entries, ",")

    def count_rule_matches(kind: str) -> Column:
        return F.size(F.filter("by_rule", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    findings = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return findings.withColumn(
        "by_rule", F.filter("spans", lambda span: span["by_rule"])
    ).select(
        "doc_id",
        *(count_rule_matches(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans("by_rule"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained without the 25% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, fit_standard_language_identifier(docs)
    )
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
        "cross_entropy",
    )


def fit_standard_language_identifier(docs: DataFrame) -> language.LanguageIdentifier:
    return language.fit_language_identifier(docs.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing repeated passages of at least 400 bytes."""
    deduplicated = passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return forest.jaccard_join(read_table(spark, data_dir, "documents"))
