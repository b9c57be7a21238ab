import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpora import (
    documents,
    mutate_text,
    jaccard,
    find_component_roots,
    generate_text,
    words,
)
from tests.making import collect_sorted_rows
from txfeatures.llm import verification
from txfeatures.llm.forest import LSHForestConfig, jaccard_join, choose_prefix_length


def shingles(text: str | None) -> set:
    tokens = (text or "").lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_jaccard_join(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if not shingle_sets[i].isdisjoint(shingle_sets[j])
        and jaccard(shingle_sets[i], shingle_sets[j]) >= 0.8
    ]
    roots = find_component_roots(range(len(rows)), edges)
    degrees = Counter(sum(edges, ()))
    return [(row[0], rows[roots[i]][0], degrees[i]) for i, row in enumerate(rows)]


def test_clusters_and_degrees_match_brute_force(spark):
    rng = random.Random(1)
    base_text, mutated_text, long_text = (
        generate_text(rng, 120),
        generate_text(rng, 100),
        generate_text(rng, 60_000),
    )
    texts = [mutate_text(rng, base_text, rng.randint(0, 4)) for _ in range(70)] + [
        base_text
    ] * 60
    texts += [mutated_text := mutate_text(rng, mutated_text, 2) for _ in range(12)]
    texts += [generate_text(rng, rng.randint(1, 60)) for _ in range(40)]
    threshold_tokens = words(rng, 54)
    texts += [
        " ".join(threshold_tokens),
        " ".join(threshold_tokens[:44]),
        " ".join(threshold_tokens[11:]),
    ]
    texts += [
        long_text,
        mutate_text(rng, long_text, 50),
        None,
        "",
        " ",
        "Two words",
        "two\nWORDS ",
        "two",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *[(999, "a repeated row")] * 2]
    clusters_df = jaccard_join(
        documents(spark, [*rows, (None, base_text)]), LSHForestConfig(block_rows=16)
    )
    assert collect_sorted_rows(clusters_df) == [
        (None, None, 0),
        *brute_force_jaccard_join(rows),
    ]


def test_counts_edges_between_nearly_identical_texts_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(2)
    base_text = generate_text(rng, 200)
    texts = [base_text, *(mutate_text(rng, base_text, 1) for _ in range(150))]
    texts += [*texts[1:20], *(mutate_text(rng, base_text, 4) for _ in range(10))]
    rows = list(enumerate(texts))
    query_row_counts = []
    original_compare = verification._compared_in_blocks

    def spy_compare(members_df, *args):
        query_row_counts.append(members_df.filter("asks").count())
        return original_compare(members_df, *args)

    monkeypatch.setattr(verification, "_compared_in_blocks", spy_compare)
    assert collect_sorted_rows(
        jaccard_join(documents(spark, rows), LSHForestConfig(block_rows=16))
    ) == brute_force_jaccard_join(rows)
    assert query_row_counts[-1] == 11


@pytest.mark.parametrize(
    "matches, recall, prefix",
    [
        ([10] * 100, 0.9, 10),
        ([10] * 100, 0.9999, 6),
        ([10] * 80 + [7] * 15 + [3] * 5, 0.9, 7),
    ],
)
def test_shortens_prefix_until_target_recall_is_met(spark, matches, recall, prefix):
    probes_df = spark.createDataFrame(matches, "long").toDF("probe_match")
    assert choose_prefix_length(probes_df, LSHForestConfig(recall=recall)) == prefix


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted_rows(jaccard_join(documents(spark, []))) == []
