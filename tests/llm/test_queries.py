"""Tests for the queries over the stored Parquet tables."""

import hashlib
import zlib
from collections import Counter
from itertools import compress, groupby

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import find_similar_pairs, find_component_roots
from tests.llm.test_forest import shingles as word_shingles
from tests.llm.test_lines import shingles as line_shingles
from tests.making import collect_sorted_rows
from txfeatures.llm import queries, queries_sql
from txfeatures.llm.identifiers import PII_KINDS, find_mentions


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def stored(data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_dedup, queries_sql.EXACT_DEDUP),
        (queries.source_mix, queries_sql.SOURCE_SIZES),
    ],
    ids=["exact_dedup", "source_mix"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        assert collect_sorted_rows(query(spark, data_dir), *expected.columns) == sorted(
            expected.fetchall()
        )


def test_contamination_flag_matches_benchmark_ngram_overlap(spark, data_dir, stored):
    def word_ngrams(text: str) -> set:
        return set(zip(*(text.split()[offset:] for offset in range(13))))

    items = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    benchmark_ngrams = set().union(*map(word_ngrams, items))
    expected = [
        (doc_id, bool(word_ngrams(row["text"]) & benchmark_ngrams))
        for doc_id, row in stored.items()
    ]
    result_df = queries.benchmark_decontamination(spark, data_dir)
    assert collect_sorted_rows(result_df, "doc_id", "contaminated") == sorted(expected)


def test_language_id_is_accurate_on_held_out_documents(spark, data_dir, stored):
    rows = queries.language_id(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == stored[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert len(rows) == len(stored) and sum(is_correct) >= 0.99 * len(is_correct)
    assert sum(row.rejected for row in rows) <= 0.01 * len(rows)


def test_personal_data_report_counts_and_hashes_rule_based_spans(
    spark, data_dir, stored
):
    rows = queries.personal_data_report(spark, data_dir).collect()
    assert len(rows) == len(stored)
    for row in rows:
        spans = [
            mention
            for mention in find_mentions(stored[row.doc_id]["text"])
            if mention.kind
        ]
        spans.sort(key=lambda span: (span.start, PII_KINDS.index(span.kind)))
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert row[1:5] == tuple(
            sum(span.kind == kind for span in spans) for kind in PII_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_jaccard_join_components_and_degrees_match_exact_join(spark, data_dir, stored):
    edges = find_similar_pairs(
        {doc_id: word_shingles(row["text"]) for doc_id, row in stored.items()}
    )
    roots = find_component_roots(stored, edges)
    degrees = Counter(node for edge in edges for node in edge)
    expected = sorted((doc_id, roots[doc_id], degrees[doc_id]) for doc_id in stored)
    assert (
        edges
        and collect_sorted_rows(queries.ngram_jaccard_join(spark, data_dir)) == expected
    )


def test_line_dedup_has_high_recall_and_removes_no_more_than_exact_join(
    spark, data_dir, stored
):
    doc_lines = [
        (doc_id, line)
        for doc_id in sorted(stored)
        for line in map(str.strip, stored[doc_id]["text"].split("\n"))
        if line
    ]
    shingle_sets = {line: line_shingles(line) for _, line in doc_lines}
    roots = find_component_roots(shingle_sets, find_similar_pairs(shingle_sets))
    seen = set()
    expected = Counter()
    for doc_id, line in doc_lines:
        expected[doc_id] += roots[line] in seen
        seen.add(roots[line])
    removed_counts = dict(
        collect_sorted_rows(
            queries.fuzzy_line_dedup(spark, data_dir), "doc_id", "n_removed"
        )
    )
    assert (
        Counter(removed_counts) <= expected
        and sum(removed_counts.values()) >= 0.999 * expected.total() > 0
    )


def test_suffix_array_dedup_removes_exactly_the_repeated_byte_windows(
    spark, data_dir, stored
):
    def hash_windows(data: bytes) -> list[int]:
        return [hash(data[offset : offset + 400]) for offset in range(len(data) - 399)]

    texts = {doc_id: row["text"].encode() for doc_id, row in stored.items()}
    hash_counts = Counter(
        window_hash for data in texts.values() for window_hash in hash_windows(data)
    )
    expected = []
    for doc_id, data in sorted(texts.items()):
        keep_mask = bytearray([1]) * len(data)
        for offset, window_hash in enumerate(hash_windows(data)):
            if hash_counts[window_hash] > 1:
                keep_mask[offset : offset + 400] = bytes(400)
        span_count = sum(not is_kept for is_kept, _ in groupby(keep_mask))
        digest = hashlib.sha256(bytes(compress(data, keep_mask))).hexdigest()
        expected.append((doc_id, len(data), keep_mask.count(0), span_count, digest))
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, data_dir)) == expected
