"""Tests for the utilities shared by the Jaccard join and line deduplication."""

import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import jaccard, find_component_roots
from tests.making import collect_sorted_rows
from txfeatures.llm.batches import align_batches_to_groups
from txfeatures.llm.minhash import MinHasher, word_shingles
from txfeatures.llm.union_find import components
from txfeatures.llm.verification import SimilarityConfig, cluster_similar_texts
from txfeatures.workspace import Scratch


@pytest.fixture
def scratch(spark):
    with Scratch(spark, "test") as tables:
        yield tables


@pytest.mark.parametrize("size", [10, 100, 2000])
def test_minhash_estimates_jaccard_and_lsh_bands_reach_expected_recall(size):
    sets = np.random.default_rng(size).integers(0, 2**64, (1000, size), np.uint64)
    subset_size = size * 9 // 10
    offsets = np.arange(1001) * subset_size
    overlapping_subsets = sets[:, :subset_size], sets[:, -subset_size:]
    left_sigs, right_sigs = (
        MinHasher(192).sign(subset.ravel(), offsets) for subset in overlapping_subsets
    )
    assert (left_sigs == right_sigs).mean() == pytest.approx(0.8, abs=0.01)
    assert (left_sigs == right_sigs).reshape(1000, 24, 8).all(axis=2).any(
        axis=1
    ).mean() > 0.97


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.lists(st.sampled_from("abcde"))] * 2), min_size=1))
def test_pair_verification_matches_exact_jaccard_threshold(pairs):
    left_texts, right_texts = (
        pa.array(map(" ".join, side), pa.string()) for side in zip(*pairs)
    )
    is_similar = SimilarityConfig(partial(word_shingles, width=1), 0.6).links(
        left_texts, right_texts
    )
    assert is_similar.tolist() == [
        jaccard(set(left), set(right)) >= 0.6 for left, right in pairs
    ]


def test_aligned_batches_do_not_split_groups():
    batch_keys = [[1, 1], [], [1, 2], [2], [3, 3], [4, 5, 5]]
    batches = (
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batch_keys
    )
    aligned_keys = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, ["key"])
    ]
    assert aligned_keys == [[1, 1, 1], [2, 2], [3, 3, 4], [5, 5]]


def test_connected_components_on_long_chain_star_and_random_edges(spark, scratch):
    rng = random.Random(1)
    chain = rng.sample(range(-400, 0), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((9999, leaf) for leaf in range(5000, 5600)),
        (7777, 7777),
    ]
    edges += [(rng.randrange(600), rng.randrange(600)) for _ in range(300)] * 2
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    components_df = components(spark.createDataFrame(edges, "a long, b long"), scratch)
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_finds_similar_pairs_not_involving_bucket_representative(spark, scratch):
    rows = [
        (0, "x y z"),
        (1, "a b c d"),
        (2, "a b c d e"),
        (3, "b c d e"),
        (4, "x y z"),
        (5, "q"),
    ]
    texts_df = spark.createDataFrame(
        [*rows, (6, "b c d e f")], "member long, text string"
    )
    members = [*((1, member) for member in range(6)), (2, 3), (2, 6)]
    buckets_df = spark.createDataFrame(members, "bucket long, member long")
    config = SimilarityConfig(partial(word_shingles, width=1), 0.8, block_rows=2)
    _, roots_df = cluster_similar_texts(
        buckets_df, lambda ids_df: texts_df.join(ids_df, "member"), config, scratch
    )
    assert collect_sorted_rows(roots_df) == [(2, 1), (3, 1), (4, 0), (6, 1)]
