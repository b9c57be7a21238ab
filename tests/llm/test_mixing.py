import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents
from tests.making import collect_sorted_rows
from txfeatures.llm import mixing
from txfeatures.llm.queries import build_standard_mixing_plan

MAX_DOC_LENGTH = 40


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    sources = ["hot"] * 4000 + ["Z"] * 30 + ["a"] * 900 + ["é"] * 300 + [None] * 1500
    rows = [
        (doc_id, "w \n" * rng.randint(1, MAX_DOC_LENGTH), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (-1, None, "silent"),
        (-2, " ", "a"),
        *[(-3, "twice", "a")] * 2,
        (None, "no id", "a"),
    ]
    return documents(spark, rows, "source")


@pytest.fixture(scope="module")
def sizes(docs):
    return mixing.compute_document_sizes(docs)


@pytest.fixture(scope="module")
def plan(sizes):
    return build_standard_mixing_plan(sizes)


def compute_redistributed_targets(sizes: dict, weights: dict) -> dict:
    capped_targets: dict = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped_targets
        )
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
        } | capped_targets
        newly_capped = {
            source: 2 * size
            for source, size in sizes.items()
            if targets[source] > 2 * size
        }
        if not newly_capped:
            return targets
        capped_targets |= newly_capped


def test_targets_are_proportional_to_weights_and_capped_at_two_epochs(plan):
    weights = {"Z": 3, "a": 1, "hot": 2, "silent": 3, "é": 1, None: 2}
    expected = compute_redistributed_targets(
        dict(collect_sorted_rows(plan, "source", "source_size")), weights
    )
    assert dict(collect_sorted_rows(plan, "source", "target")) == pytest.approx(
        expected
    )


def test_sampled_words_per_source_are_within_half_a_document_of_target(
    docs, sizes, plan
):
    sampled_df = mixing.count_sampled_words(sizes, plan)
    assert sampled_df.count() == docs.count()
    assert sampled_df.filter("taken NOT IN (0, size, 2 * size)").isEmpty()
    for _, target, word_count in collect_sorted_rows(
        sampled_df.groupBy("source", "target").agg(F.sum("taken"))
    ):
        assert abs(word_count - target) <= MAX_DOC_LENGTH / 2


def test_mix_contains_planned_copies_regardless_of_partitioning(docs, sizes, plan):
    mixed_df = mixing.mix(docs.repartition(5), plan)
    assert mixed_df.columns == [*docs.columns, "epoch_"]
    planned_copies = collect_sorted_rows(
        mixing.count_sampled_words(sizes, plan), "doc_id", "copies"
    )
    expected = Counter(
        (doc_id, epoch) for doc_id, copies in planned_copies for epoch in range(copies)
    )
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "epoch_")) == expected


def test_larger_budget_samples_superset_of_smaller_budget(sizes):
    hot_source_df = (
        sizes.filter("source = 'hot'")
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"))
    )
    budgets = [0.0, 500.0, 9000.0]
    plan = mixing.build_mixing_plan(
        sizes, hot_source_df.withColumn("target", F.explode(F.lit(budgets)))
    )
    sampled_rows = collect_sorted_rows(
        mixing.count_sampled_words(sizes, plan).filter("copies > 0"), "target", "doc_id"
    )
    zero_budget_ids, small_budget_ids, large_budget_ids = (
        {doc_id for target, doc_id in sampled_rows if target == budget}
        for budget in budgets
    )
    assert set() == zero_budget_ids < small_budget_ids < large_budget_ids


def test_counts_all_words_in_very_long_text(spark):
    docs = documents(spark, [(1, "a b\t" * 300_000, "s")], "source")
    assert collect_sorted_rows(mixing.compute_document_sizes(docs)) == [
        (1, "s", 300_000)
    ]


def test_empty_input_returns_empty_mix(spark):
    sizes = mixing.compute_document_sizes(documents(spark, [], "source"))
    assert (
        collect_sorted_rows(
            mixing.count_sampled_words(sizes, build_standard_mixing_plan(sizes))
        )
        == []
    )
