"""Cluster the texts in candidate buckets by verifying their exact Jaccard similarity.

The full set of pairs in a bucket is never materialised. Each member is first compared with the
bucket's leader (its smallest member), which resolves nearly all buckets in linear time. If a bucket
still spans multiple clusters, members outside the leader's cluster are compared blockwise with all
others, and tasks emit only the resulting merges.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfeatures.llm.batches import (
    Batches,
    map_batches,
    numbers,
    lengths_to_offsets,
    iter_run_bounds,
    slice_batches,
    align_batches_to_groups,
)
from txfeatures.llm.minhash import Shingles, distinct_shingles
from txfeatures.llm.union_find import components, find_local_roots
from txfeatures.operators.skew import find_hot_keys, lookup_join
from txfeatures.workspace import Scratch

_TILE = ("group", "low", "high")
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have Jaccard similarity >= ``threshold``.

    A block holds about ``block_rows`` texts or ``block_bytes``. Block size does not affect results.
    """

    shingles: Callable[[pa.Array], Shingles]
    threshold: float
    block_rows: int = 512
    block_bytes: int = 1 << 20

    @property
    def load(self) -> Column:
        """The fraction of a block that a text occupies, based on the ``bytes`` column."""
        return F.greatest(F.col("bytes") / self.block_bytes, F.lit(1 / self.block_rows))

    def sets(self, texts: pa.Array) -> Shingles:
        """Return the distinct shingles of each text in a non-empty array."""
        chunks = slice_batches([pa.record_batch({"text": texts})], "text")
        hashes, offsets = zip(
            *(distinct_shingles(*self.shingles(chunk["text"])) for chunk in chunks)
        )
        return np.concatenate(hashes), lengths_to_offsets(
            np.concatenate(list(map(np.diff, offsets)))
        )

    def links(self, texts: pa.Array, others: pa.Array) -> np.ndarray:
        """Return whether each text matches the text at the same index in ``others``."""
        interleaved = np.arange(2 * len(texts)).reshape(2, -1).T.ravel()
        hashes, offsets = self.sets(pa.concat_arrays([texts, others]).take(interleaved))
        _, union_offsets = distinct_shingles(hashes, offsets[::2])
        total_sizes = np.diff(offsets[::2])
        return self.reached(total_sizes - np.diff(union_offsets), total_sizes)

    def reached(
        self, intersection_sizes: np.ndarray, total_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether set pairs meet the threshold, given intersection and summed set sizes."""
        return (
            intersection_sizes / np.maximum(total_sizes - intersection_sizes, 1)
            >= self.threshold
        )


def cluster_similar_texts(
    buckets: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Cluster all matching texts that share a bucket.

    ``buckets`` has distinct rows of ``bucket`` and ``member``. ``fetch_texts`` takes a stored table
    of members and returns one row per member with its ``text``. Returns those rows with ``bytes``
    added, and the ``root`` of each ``member`` that is not the smallest in its cluster.
    """
    buckets = scratch.store(buckets)
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("member").alias("leader"),
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("member")).alias("roster"),
    )
    # Similar texts collide in many buckets, so deduplicate buckets with identical members.
    unique_buckets = bucket_stats.filter(F.col("size") > 1).groupBy(
        "leader", "size", "roster"
    )
    unique_buckets = unique_buckets.agg(F.min("bucket").alias("bucket")).drop("roster")
    members = scratch.store(lookup_join(buckets, unique_buckets, ["bucket"], "inner"))
    texts = fetch_texts(scratch.store(members.select("member").distinct()))
    texts = scratch.store(texts.withColumn("bytes", F.octet_length("text")))

    roots = components(_match_to_leaders(members, texts, similarity), scratch)
    unresolved = scratch.store(_find_unresolved_buckets(members, roots, texts))
    if not unresolved.isEmpty():
        matches = _compared_in_blocks(unresolved, texts, similarity)
        merge_edges = scratch.store(
            matches.filter("label != root").select("label", "root")
        )
        if not merge_edges.isEmpty():
            merged = components(merge_edges, scratch)
            remapped = lookup_join(roots, merged.toDF("root", "new_root"), ["root"])
            remapped = remapped.select("node", F.coalesce("new_root", "root"))
            roots = scratch.store(merged.union(remapped))
    return texts, roots.toDF("member", "root")


def count_similar_texts(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """For each ``member``, sum the ``weight`` of its matches within the same ``group``.

    A group is identified by one of its members, the leader. Core members are known to match each
    other without comparison, so the cost is O(non-core members * all members).
    """
    core_ids = _find_core_members(members, texts, similarity, scratch)
    core, non_core = (
        members.join(core_ids, "member", how) for how in ("left_semi", "left_anti")
    )
    totals = core.groupBy("group").agg(F.sum("weight").alias("total"))
    core_counts = lookup_join(core, totals, ["group"], "inner")
    core_counts = core_counts.select(
        "member", (F.col("total") - F.col("weight")).alias("links")
    )

    flagged = non_core.withColumn("asks", F.lit(True)).union(
        core.withColumn("asks", F.lit(False))
    )
    matches = _compared_in_blocks(
        flagged.withColumn("label", F.col("member")), texts, similarity
    )
    all_counts = core_counts.union(matches.select("label", "links"))
    return all_counts.groupBy("member").agg(F.sum("links").alias("links"))


def _find_core_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Find members within half the maximum distance of their leader, in groups over two blocks.

    Jaccard distance satisfies the triangle inequality, so any two core members of a group match.
    """
    group_sizes = members.groupBy("group").agg(F.sum(similarity.load).alias("blocks"))
    large_groups = group_sizes.filter(F.col("blocks") > 2).select("group")
    if large_groups.isEmpty():
        return members.select("member").limit(0)
    pairs = lookup_join(
        members, large_groups, ["group"], "left_semi"
    ).withColumnRenamed("group", "leader")
    core_similarity = replace(similarity, threshold=(1 + similarity.threshold) / 2)
    return scratch.store(
        _match_to_leaders(pairs, texts, core_similarity).select("member")
    )


def _match_to_leaders(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            is_match = similarity.links(batch["text"], batch["leader_text"])
            yield batch.select(["member", "leader"]).filter(is_match)

    texts = texts.select("member", "text")
    pairs = members.filter("member != leader").select("member", "leader").distinct()
    hot_keys = find_hot_keys(members, ["leader"])
    leaders = texts.toDF("leader", "leader_text")
    pairs = lookup_join(
        pairs.join(texts, "member"), leaders, ["leader"], "inner", hot_keys
    )
    return map_batches(pairs, verify_pairs, "member long, leader long")


def _find_unresolved_buckets(
    members: DataFrame, roots: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the members of buckets that may contain more matches, with their cluster as ``label``.

    Buckets with the same leader overlap heavily, so they are compared as one ``group``.
    """
    hot_keys = find_hot_keys(members, ["bucket"])
    labelled = members.filter(F.col("size") > 2).join(
        roots.toDF("member", "root"), "member", "left"
    )
    label = F.coalesce("root", "member").alias("label")
    labelled = labelled.select(
        "bucket", F.col("leader").alias("group"), "member", label
    )
    bucket_stats = labelled.groupBy("bucket").agg(
        F.min_by("label", "member").alias("leading"),
        (F.min("label") < F.max("label")).alias("mixed"),
    )
    unresolved = lookup_join(
        labelled, bucket_stats.filter("mixed"), ["bucket"], "inner", hot_keys
    )
    with_sizes = unresolved.join(texts.select("member", "bytes"), "member")
    is_probe = (F.col("label") != F.col("leading")).alias("asks")
    deduplicated = with_sizes.select(
        "group", "member", "label", "bytes", is_probe
    ).distinct()
    return deduplicated.withColumn("weight", F.lit(1).cast("long"))


def _compared_in_blocks(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each probe member (``asks`` is true) with the rest of its ``group``, once per pair.

    Tasks process one *tile* (a pair of blocks from one group) at a time. Each matched member yields
    its ``label``, the smallest connected label as ``root``, and its matches' weight as ``links``.
    """

    def compare_tiles(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(slice_batches(batches, "text"), _TILE):
            hashes, offsets = similarity.sets(batch["text"])
            group, low, high, block, label, weight = (
                numbers(batch[name]) for name in (*_TILE, "block", "label", "weight")
            )
            links = np.zeros(len(batch), np.int64)
            root = label.copy()
            for begin, end in iter_run_bounds(group, low, high):
                sides = (
                    np.flatnonzero(block[begin:end] == side[begin])
                    for side in (low, high)
                )
                shingle_sets = hashes, offsets[begin : end + 1]
                left, right = begin + _find_similar_pairs(
                    shingle_sets, *sides, similarity
                )
                if len(left):
                    np.add.at(links, left, weight[right])
                    np.add.at(links, right, weight[left])
                    nodes, roots = find_local_roots(label[left], label[right])
                    matched = begin + np.flatnonzero(links[begin:end])
                    root[matched] = roots[np.searchsorted(nodes, label[matched])]
            yield pa.record_batch(
                {"label": label, "root": root, "links": links}
            ).filter(links > 0)

    with_blocks = _assign_blocks(members, similarity).join(
        texts.select("member", "text"), "member"
    )
    tiled = with_blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    tiled = tiled.select(
        "group",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
        "block",
        "label",
        "weight",
        "text",
    )
    by_tile = tiled.repartition(*_TILE).sortWithinPartitions(*_TILE)
    return map_batches(by_tile, compare_tiles, "label long, root long, links long")


def _assign_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each member a ``block`` (probes first) to compare with blocks below ``partners``."""
    load = similarity.load
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("asks"), load))).alias("asking"),
        F.zeroifnull(F.ceil(F.sum(F.when(~F.col("asks"), load)))).alias("silent"),
        (F.sum(load) <= 1).alias("fits_one"),
    )
    is_probe = F.col("asks") | F.col("fits_one")
    member_hash = F.xxhash64("member")
    non_probe_blocks = F.when(F.col("fits_one"), 0).otherwise(F.col("silent"))
    block = F.when(is_probe, F.pmod(member_hash, "asking")).otherwise(
        F.col("asking") + F.pmod(member_hash, non_probe_blocks)
    )
    partners = F.col("asking") + F.when(is_probe, non_probe_blocks).otherwise(0)
    with_counts = lookup_join(members, block_counts, ["group"], "inner")
    return with_counts.select(
        *members.columns, block.alias("block"), partners.alias("partners")
    )


def _find_similar_pairs(
    shingle_sets: Shingles,
    left: np.ndarray,
    right: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return the matching pairs between ``left`` and ``right`` as two rows of indices.

    Intersection sizes are computed by matrix multiplication, with one column per repeated shingle.
    """
    hashes, offsets = shingle_sets
    hashes = hashes[offsets[0] : offsets[-1]]
    sizes = np.diff(offsets)
    order = np.argsort(hashes)
    hashes = hashes[order]
    text_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_repeat = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    text_indices = text_indices[is_shared]

    intersection_sizes = np.zeros((len(left), len(right)))
    for begin, end in iter_run_bounds(columns // max(_MATRIX_CELLS // len(sizes), 1)):
        chunk_columns = columns[begin:end] - columns[begin]
        matrix = np.zeros((len(sizes), chunk_columns[-1] + 1), np.float32)
        matrix[text_indices[begin:end], chunk_columns] = 1
        intersection_sizes += matrix[left] @ matrix[right].T
    is_match = similarity.reached(intersection_sizes, sizes[left, None] + sizes[right])
    left_idx, right_idx = np.nonzero(
        np.triu(is_match, 1) if np.array_equal(left, right) else is_match
    )
    return np.array([left[left_idx], right[right_idx]])
