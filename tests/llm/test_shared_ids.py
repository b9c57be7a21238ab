"""A match in one document must not drop or modify another that shares its ID, including a null ID.

The email address here is synthetic test data.
"""

import random

import pytest

from tests.llm.corpora import documents, mutate_text, generate_text
from tests.making import collect_sorted_rows
from txfeatures.llm import (
    decontamination,
    exact,
    forest,
    language,
    lines,
    passages,
    personal_data,
)

IDS = (None, 1)


@pytest.fixture
def rng():
    return random.Random(1)


@pytest.fixture
def clean(rng):
    return [
        (doc_id, f"{generate_text(rng, 60)}\n{generate_text(rng, 60)}")
        for doc_id in IDS
    ]


def make_docs_with_shared_ids(spark, clean_rows, text, *extra_rows):
    """Build a DataFrame of the clean rows, a ``text`` row for each of their IDs, and any extras."""
    return documents(
        spark, [*clean_rows, *((doc_id, text) for doc_id in IDS), *extra_rows]
    )


def test_language_filter_drops_only_rejected_documents(spark, clean):
    untrained_model = language.LanguageIdentifier(order=4, models={})
    filtered_df = language.drop_unidentified(
        make_docs_with_shared_ids(spark, clean, "123"), untrained_model
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == clean


def test_exact_dedup_drops_only_duplicates(spark, clean):
    deduped_df = exact.drop_exact_duplicates(
        make_docs_with_shared_ids(spark, clean, "A copy", (None, "A copy"))
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "A copy"),
        *clean,
    ]


def test_near_dedup_matches_and_drops_only_near_duplicates(spark, rng, clean):
    original_row = (0, generate_text(rng, 200))
    docs_df = documents(
        spark, [*clean, original_row, (1, mutate_text(rng, original_row[1], 1))]
    )
    assert collect_sorted_rows(forest.jaccard_join(docs_df)) == [
        (None, None, 0),
        (0, 0, 1),
        (1, 0, 1),
        (1, 1, 0),
    ]
    assert set(
        collect_sorted_rows(forest.drop_near_duplicates(docs_df), "doc_id", "text")
    ) == {original_row, *clean}


def test_keeps_one_of_two_near_duplicates_with_same_id(spark, rng):
    original_text = generate_text(rng, 200)
    docs_df = documents(
        spark, [(doc_id, mutate_text(rng, original_text, 1)) for doc_id in (1, 1, 2)]
    )
    assert collect_sorted_rows(forest.drop_near_duplicates(docs_df), "doc_id") == [(1,)]


def test_decontamination_drops_only_contaminated_documents(spark, rng, clean):
    item = generate_text(rng, 30)
    benchmark_df = spark.createDataFrame([(0, item)], "item_id long, text string")
    filtered_df = decontamination.drop_contaminated(
        make_docs_with_shared_ids(spark, clean, item), benchmark_df
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == clean


def test_reports_contamination_only_for_matching_documents(spark, rng, clean):
    item = generate_text(rng, 30)
    benchmark_df = spark.createDataFrame([(0, item)], "item_id long, text string")
    summary_df = decontamination.summarize_contamination(
        make_docs_with_shared_ids(spark, clean, item), benchmark_df
    )
    assert collect_sorted_rows(summary_df, "doc_id", "n_items") == [
        (None, 0),
        (None, 1),
        (1, 0),
        (1, 1),
    ]


def test_removes_duplicate_lines_only_from_matching_documents(spark, clean):
    deduped_df = lines.remove_duplicate_lines(
        make_docs_with_shared_ids(spark, clean, "Footer\nFooter")
    )
    assert set(collect_sorted_rows(deduped_df, "doc_id", "text")) == {
        (None, "Footer"),
        (1, ""),
        *clean,
    }


def test_removes_repeated_passages_only_from_matching_documents(spark, rng, clean):
    deduped_df = passages.remove_repeated_passages(
        make_docs_with_shared_ids(spark, clean, generate_text(rng, 100))
    )
    actual = {
        (doc_id, kept_bytes.decode())
        for doc_id, kept_bytes in collect_sorted_rows(deduped_df, "doc_id", "kept")
    }
    assert actual == {(None, ""), (1, ""), *clean}


def test_redacts_pii_only_in_matching_documents(spark, clean):
    redacted_df = personal_data.redact_personal_data(
        make_docs_with_shared_ids(spark, clean, "a@b.example")
    )
    assert set(collect_sorted_rows(redacted_df)) == {
        (None, "[EMAIL]"),
        (1, "[EMAIL]"),
        *clean,
    }


def test_reports_pii_only_for_matching_documents(spark, clean):
    pii_df = personal_data.find_personal_data(
        make_docs_with_shared_ids(spark, clean, "a@b.example")
    )
    span_counts_df = pii_df.selectExpr("doc_id", "size(spans) AS spans")
    assert collect_sorted_rows(span_counts_df) == [(None, 0), (None, 1), (1, 0), (1, 1)]
