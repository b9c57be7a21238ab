import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, generate_text
from txfeatures.llm import suffixes
from txfeatures.llm.passages import remove_repeated_passages


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=120),
    st.integers(1, 20),
    st.randoms(),
)
def test_suffix_and_lcp_arrays_match_naive_reference(values, depth, rng):
    data = bytes([*values, 0, *[255] * (depth + 8)])
    starts = np.array(
        [offset for offset in range(len(values)) if rng.random() < 0.8], np.int64
    )
    suffix_array = suffixes.build_suffix_array(
        np.frombuffer(data, np.uint8), starts, depth
    )
    prefixes = [data[offset : offset + depth] for offset in suffix_array]
    assert sorted(suffix_array) == list(starts) and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert (
        list(
            suffixes.compute_lcp_array(
                np.frombuffer(data, np.uint8), suffix_array, depth
            )
        )
        == expected_lcp
    )


def test_sorts_ties_incrementally_when_over_memory_limit(monkeypatch):
    monkeypatch.setattr(suffixes, "_COMPARED_BYTES", 500)
    rng = random.Random(1)
    data = b"".join(rng.choices([b"abababababababab", b"ba", b"c"], k=200))
    windows = [data[offset : offset + 40] for offset in range(len(data) - 39)]
    repeated_starts = suffixes.find_repeated_starts(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), 40
    )
    assert list(repeated_starts) == [
        offset for offset, window in enumerate(windows) if windows.count(window) > 1
    ]


def brute_force_passage_dedup(rows, min_length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(data[offset : offset + min_length])
        for _, data in encoded_docs
        for offset in range(len(data) - min_length + 1)
    )
    results = Counter()
    for doc_id, data in encoded_docs:
        spans = []
        for offset in range(len(data) - min_length + 1):
            if window_counts[hash(data[offset : offset + min_length])] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= offset else offset,
                        offset + min_length,
                    )
                )
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        retained_bytes = b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        results[doc_id, len(data), tuple(spans), retained_bytes] += 1
    return results


def removed(spark, rows, min_length, **options):
    deduplicated_rows = remove_repeated_passages(
        documents(spark, rows), min_length, **options
    ).collect()
    return Counter(
        (row[0], row[1], tuple(map(tuple, row.spans)), row.kept)
        for row in deduplicated_rows
    )


def test_400_byte_passage_deduplication_matches_brute_force(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 120)
    long_text = generate_text(rng, 45_000)
    intra_doc_passage = generate_text(rng, 90)
    texts = [
        f"{generate_text(rng, 30)} {passage[rng.randrange(200) :]} {generate_text(rng, 9)}"
        for _ in range(30)
    ]
    texts += [
        long_text,
        long_text[130_900:131_500],
        long_text[5000:5399],
        long_text[9000:9400],
        f"{intra_doc_passage}|{intra_doc_passage}",
    ]
    texts += [
        long_text[20_000:20_300],
        long_text[20_300:20_600],
        None,
        "",
        "z" * 400,
        "y" * 401,
        "ab" * 3000,
    ]
    texts += ["é" + "ж€" * 90 + "é", "©" + "ж€" * 90 + "è"]
    rows = [*enumerate(texts), *[(-1, generate_text(rng, 80))] * 2, (None, passage)]
    assert removed(spark, rows, 400) == brute_force_passage_dedup(rows, 400)


def test_splits_skewed_anchor_without_losing_matches(spark):
    rng = random.Random(4)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=12))

    rows = [
        (doc_id, f"{generate_noise()}common text{generate_noise()}")
        for doc_id in range(300)
    ]
    assert removed(spark, rows, 20, task_bytes=300) == brute_force_passage_dedup(
        rows, 20
    )


@pytest.mark.parametrize("rows", [[], [(1, "short")]], ids=["empty", "short"])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    assert removed(spark, rows, 400) == brute_force_passage_dedup(rows, 400)
