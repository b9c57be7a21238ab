"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random

import pytest

from tests.llm.corpora import documents, generate_text
from tests.making import collect_sorted_rows
from txfeatures.llm.decontamination import (
    find_benchmark_matches,
    summarize_contamination,
)

QUESTION_TEMPLATE = (
    "{} walks {} to the market and buys {} apples. On the way home {} meets {} and gives away {} "
    "of them. How many apples does {} have left?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "3 km", "12", "Alice", "Bob", "5", "Alice"
)
NUMERIC_ITEM = "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"
BENCHMARK_ITEMS = [
    ORIGINAL_QUESTION,
    "What is the boiling point of lead?",
    NUMERIC_ITEM,
    "Yes or no?",
    None,
    "",
]

FILLER = generate_text(random.Random(1), 100_000)
VERBATIM_CASES = {
    "inside": f"Some notes by Carl. {ORIGINAL_QUESTION} More notes.",
    "lower case": ORIGINAL_QUESTION.lower(),
    "upper case": ORIGINAL_QUESTION.upper(),
    "other spacing": ORIGINAL_QUESTION.replace(" ", "\n  ").replace(".", " …"),
    "end of a long text": f"{FILLER} {ORIGINAL_QUESTION}",
    "one word replaced": ORIGINAL_QUESTION.replace("home", "back"),
    "short item": "He asked: what is the boiling point of lead? Nobody knew.",
    "numbers only": f"Counting: {NUMERIC_ITEM}.",
}
REPARAMETERISED_CASES = {
    "all slots": QUESTION_TEMPLATE.format(
        "Chen", "2.5 miles", "1,200", "Chen", "Émile", "seven", "Chen"
    ),
    "full names": QUESTION_TEMPLATE.format(
        "Ann Lee", "40m", "9", "Ann Lee", "Bob", "5", "Ann Lee"
    ),
}
CLEAN_CASES = {
    "names mixed up": QUESTION_TEMPLATE.format(
        "Chen", "2 m", "9", "Dora", "Egon", "4", "Fay"
    ),
    "two people as one": QUESTION_TEMPLATE.format(
        "Chen", "2 m", "9", "Chen", "Chen", "4", "Chen"
    ),
    "common phrase": "Alice walks 3 km to the market and then rests.",
    "other numbers": "9 8 7 6 5 4 3 2 1 10 20 30 40 50 60",
    "first half": "walks 3 km to the market and",
    "second half": "buys 12 apples. On the way home",
    "tiny item": "Yes or no?",
    "filler": FILLER,
    "null": None,
    "empty": "",
}


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [*enumerate(BENCHMARK_ITEMS), (0, ORIGINAL_QUESTION)]
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.fixture(scope="module")
def findings(spark, benchmark):
    cases = VERBATIM_CASES | REPARAMETERISED_CASES | CLEAN_CASES
    summary_df = summarize_contamination(
        documents(spark, enumerate(cases.values())).coalesce(1), benchmark
    )
    return dict(zip(cases, sorted(summary_df.collect())))


@pytest.mark.parametrize("case", VERBATIM_CASES | REPARAMETERISED_CASES)
def test_flags_contaminated_document(findings, case):
    assert (findings[case].contaminated, findings[case].n_items) == (True, 1)
    assert findings[case].reparameterised == (case in REPARAMETERISED_CASES)


@pytest.mark.parametrize("case", CLEAN_CASES)
def test_does_not_flag_clean_document(findings, case):
    assert findings[case][1:] == (False, 0, 0, False)


def test_duplicate_rows_match_once(spark, benchmark):
    docs = documents(
        spark, [(1, BENCHMARK_ITEMS[1])] * 2 + [(None, BENCHMARK_ITEMS[1])]
    )
    assert collect_sorted_rows(find_benchmark_matches(docs, benchmark)) == [
        (None, 1, 7, False),
        (1, 1, 7, False),
    ]


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert (
        collect_sorted_rows(summarize_contamination(documents(spark, []), benchmark))
        == []
    )
    docs = documents(spark, [(1, ORIGINAL_QUESTION)])
    assert collect_sorted_rows(summarize_contamination(docs, benchmark.limit(0))) == [
        (1, False, 0, 0, False)
    ]
