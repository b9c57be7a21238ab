import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import documents, generate_text
from tests.making import collect_sorted_rows
from txfeatures.llm import exact


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    prefix = generate_text(rng, 20)
    long_text = generate_text(rng, 150_000)
    texts = [f"{prefix} {rng.randrange(40)}" for _ in range(400)] + [
        f"{prefix} 7"
    ] * 300
    texts += [
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a \r\n\v\fb",
        "a b",
        "A b",
        " a b",
        "a b ",
        "é",
        "é",
    ]
    texts += [long_text, long_text.replace(" ", "\n"), long_text + "."]
    doc_ids = [*rng.sample(range(-5000, 5000), len(texts) - 2), -(2**63), 2**63 - 1]
    return [*zip(doc_ids, texts), *[(7777, "a repeated row")] * 3]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return sorted(
        (
            doc_id,
            min(doc_ids),
            len(doc_ids),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, doc_ids in groups.items()
        for rank, doc_id in enumerate(sorted(doc_ids))
    )


def test_duplicate_groups_match_reference_implementation(spark, rows):
    assert collect_sorted_rows(
        exact.find_exact_duplicates(documents(spark, rows))
    ) == expected(rows)


def test_large_duplicate_group_is_split_across_sort_ranges(spark, rows):
    docs = documents(spark, rows)
    range_sizes_df = (
        exact._assign_run_ids(
            exact._normalize_with_sort_key(docs), exact._sample_range_boundaries(docs)
        )
        .groupBy("range")
        .count()
    )
    assert max(size for _, size in collect_sorted_rows(range_sizes_df)) < 50


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b"),
        (1, "a  b"),
        (1, "a  b"),
        (3, None),
        (4, ""),
        (None, "x"),
        (5, "x"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = exact.drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "x"),
        (1, "a  b"),
        (3, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(exact.find_exact_duplicates(documents(spark, []))) == []
