"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All columns, including extra ones, pass through
unchanged, and empty input produces empty output. The first stage drops null and empty texts, and
the second removes duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from txfeatures.llm import decontamination, exact, forest, language, mixing
from txfeatures.llm.corpus import read_table
from txfeatures.llm.queries import (
    fit_standard_language_identifier,
    build_standard_mixing_plan,
)
from txfeatures.workspace import IterationMaterializer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or are rejected by language models fit on ``docs``."""
    return language.drop_unidentified(docs, fit_standard_language_identifier(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the lowest ``doc_id``."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster. Documents with no words are kept."""
    return forest.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering each document's copies in ``epoch``."""
    return mixing.mix(
        docs, build_standard_mixing_plan(mixing.compute_document_sizes(docs))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    materializer = IterationMaterializer(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = materializer.store(stage(spark, docs, sf_dir))
    return docs
