"""Self-join documents on the Jaccard similarity of their word n-grams using an LSH forest.

Each tree in the forest (Bawa et al., 2005) is a trie of MinHash labels, stored as sorted paths.
Texts that share a node in any tree are candidate matches. The node depth (prefix length) is tuned
to the corpus: every text is paired with a *probe*, a subset of its shingles that just meets the
similarity threshold, and the prefix is shortened until enough probes collide with their source
text in at least one tree.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.llm.batches import (
    Batches,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    slice_batches,
)
from txfeatures.llm.corpus import ROW_KEY_TYPE, select_keyed_texts, row_key, anti_join
from txfeatures.llm.hashing import mix64, hash_spans
from txfeatures.llm.minhash import MinHasher, Shingles, word_shingles
from txfeatures.llm.verification import (
    SimilarityConfig,
    count_similar_texts,
    cluster_similar_texts,
)
from txfeatures.operators.bounded import broadcast_if_small
from txfeatures.operators.skew import lookup_join, lookup_stored
from txfeatures.workspace import Scratch, materialize

_LABEL_BYTES = 2
_SHINGLE_BITS = np.uint64(48)
_SIGNATURE_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest settings. ``recall`` is the target recall for pairs right at ``threshold``."""

    threshold: float = 0.8
    words: int = 5
    recall: float = 0.9999
    trees: int = 32
    depth: int = 10
    block_rows: int = SimilarityConfig.block_rows

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.trees <= 256):
            raise ValueError("a forest needs a threshold in (0, 1] and 1 to 256 trees")

    @property
    def similarity(self) -> SimilarityConfig:
        return SimilarityConfig(
            partial(word_shingles, width=self.words), self.threshold, self.block_rows
        )

    def expected_recall(self, prefix_length: int) -> float:
        return 1 - (1 - self.threshold**prefix_length) ** self.trees


def jaccard_join(
    docs: DataFrame,
    config: LSHForestConfig = LSHForestConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` (the number of linked rows) for every row.

    Two rows are linked if the Jaccard similarity of their lowercase word n-gram sets meets the
    threshold; links are verified exactly. Each connected component forms a cluster, whose
    ``class_id`` is its minimum ``doc_id``. Identical texts, including duplicate rows, are linked
    to each other but indexed only once. A text shorter than one n-gram counts as a single n-gram.
    Rows with no words or a null id have no links. Different texts that share an id are matched
    independently.

    Texts close enough to their cluster's representative are known to be linked to each other. To
    count links, the remaining texts are compared with their whole cluster, in blocks distributed
    across executors. ``count_links=False`` skips that work and omits ``n_links``.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    clusters = _classes(docs, config, count_links)
    class_id = F.col("first.doc_id").alias("class_id")
    return clusters.select(
        "row.doc_id", class_id, *clusters.drop("row", "first").columns
    )


def drop_near_duplicates(
    docs: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep the representative document of each ``jaccard_join`` cluster, with all its columns.

    The representative has the minimum id in its cluster; ties go to the lowest text hash.
    """
    clusters = _classes(docs, config, count_links=False)
    return anti_join(
        docs, row_key(), clusters.filter(F.col("row") != F.col("first")).select("row")
    )


def _classes(docs: DataFrame, config: LSHForestConfig, count_links: bool) -> DataFrame:
    """Compute ``jaccard_join`` keyed by ``row``, with the cluster representative in ``first``."""
    with Scratch(docs.sparkSession, "forest") as scratch:
        signatures = scratch.store(_compute_signatures(docs, config))
        distinct_texts = _deduplicate_texts(signatures, scratch)

        def fetch_texts(members: DataFrame) -> DataFrame:
            member_keys = scratch.store(
                distinct_texts.select("member", "row").join(members, "member")
            )
            texts = select_keyed_texts(docs).join(
                broadcast_if_small(member_keys), "row"
            )
            return texts.select("member", "text").dropDuplicates(["member"])

        buckets = _find_candidate_buckets(
            distinct_texts, config, choose_prefix_length(distinct_texts, config)
        )
        texts, roots = cluster_similar_texts(
            buckets, fetch_texts, config.similarity, scratch
        )
        assignments = _assign_groups(distinct_texts, roots, scratch)
        columns = ["row", F.coalesce("first", "row").alias("first")]
        if count_links:
            clustered = assignments.filter("united").select("member", "weight", "group")
            members = scratch.store(
                clustered.join(texts.select("member", "bytes"), "member")
            )
            link_counts = count_similar_texts(
                members, texts, config.similarity, scratch
            )
            assignments = assignments.join(link_counts, "member", "left")
            n_links = F.zeroifnull("links") + F.zeroifnull(F.col("weight") - 1)
            columns.append(n_links.alias("n_links"))
        rows = lookup_join(signatures.select("row", "digest"), assignments, ["digest"])
        return materialize(rows.select(*columns), "classes")


def _deduplicate_texts(signatures: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each distinct linkable text with its minimum ``row``, ``weight`` and ``member`` id.

    ``weight`` is the number of rows with that text. ``member`` is the document id, or the text
    hash if several texts share that id.
    """
    linkable = signatures.filter(F.col("digest").isNotNull())
    distinct_texts = scratch.store(
        linkable.groupBy("digest", "row.text_hash", "paths", "probe_match").agg(
            F.min("row.doc_id").alias("doc_id"), F.count("*").alias("weight")
        )
    )
    id_flags = distinct_texts.groupBy("doc_id").agg((F.count("*") > 1).alias("shared"))
    flagged = lookup_stored(
        distinct_texts, scratch.store(id_flags.filter("shared")), ["doc_id"]
    )
    member = F.when(F.col("shared"), F.col("text_hash")).otherwise(F.col("doc_id"))
    return flagged.withColumns(
        {"row": F.struct("doc_id", "text_hash"), "member": member}
    )


def _assign_groups(
    distinct_texts: DataFrame, roots: DataFrame, scratch: Scratch
) -> DataFrame:
    """Assign each text its ``group`` and that group's minimum row key, ``first``.

    ``united`` flags groups with more than one distinct text.
    """
    members = distinct_texts.select("digest", "row", "member", "weight").join(
        roots, "member", "left"
    )
    members = scratch.store(members.withColumn("group", F.coalesce("root", "member")))
    groups = members.groupBy("group").agg(
        F.min("row").alias("first"), (F.count("*") > 1).alias("united")
    )
    assignments = lookup_stored(
        members, scratch.store(groups.filter("united")), ["group"]
    )
    return assignments.withColumn("first", F.coalesce("first", "row")).drop("row")


def choose_prefix_length(signatures: DataFrame, config: LSHForestConfig) -> int:
    """Return the longest prefix length whose measured and expected recall meet the target, or 1.

    Expected recall is a safeguard for corpora too small to measure reliably. Recall measured on
    the probes captures effects the formula ignores, such as repeated labels in short texts.
    """
    match_counts = dict(signatures.groupBy("probe_match").count().collect())
    num_matched = 0
    for prefix_length in range(config.depth, 1, -1):
        num_matched += match_counts.get(prefix_length, 0)
        measured_recall = (
            num_matched / sum(match_counts.values()) if match_counts else 1
        )
        if min(measured_recall, config.expected_recall(prefix_length)) >= config.recall:
            return prefix_length
    return 1


def _compute_signatures(docs: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Compute each row's ``digest``, concatenated ``paths`` and longest probe prefix match."""
    hasher = MinHasher(config.trees * config.depth)

    def compute_labels(shingles: Shingles) -> np.ndarray:
        return (
            hasher.sign(*shingles).astype("<u2").reshape(-1, config.trees, config.depth)
        )

    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SIGNATURE_SLICE_BYTES):
            shingles = word_shingles(batch["text"], config.words)
            distinct_shingles, probes = _build_recall_probes(shingles, config.threshold)
            paths = compute_labels(distinct_shingles)
            match_lengths = np.logical_and.accumulate(
                paths == compute_labels(probes), axis=2
            ).sum(axis=2)
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "digest": batch["digest"],
                    "has_words": np.diff(distinct_shingles[1]) > 0,
                    "paths": pa.array(
                        [row_paths.tobytes() for row_paths in paths], pa.binary()
                    ),
                    "probe_match": match_lengths.max(axis=1),
                }
            )

    texts = select_keyed_texts(docs).withColumn("digest", F.unhex(F.sha2("text", 256)))
    columns = "digest binary, has_words boolean, paths binary, probe_match long"
    signatures = map_batches(
        texts, compute_batch_signatures, f"row {ROW_KEY_TYPE}, {columns}"
    )
    can_link = F.col("has_words") & F.col("row.doc_id").isNotNull()
    return signatures.withColumn("digest", F.when(can_link, F.col("digest")))


def _build_recall_probes(
    shingles: Shingles, threshold: float
) -> tuple[Shingles, Shingles]:
    """Return each text's distinct shingles and a minimal subset that still meets the threshold."""
    hashes, offsets = shingles
    row_prefixes = np.arange(len(offsets), dtype=np.uint64) << _SHINGLE_BITS
    keys = np.repeat(row_prefixes[:-1], np.diff(offsets)) | hashes >> (
        64 - _SHINGLE_BITS
    )
    keys.sort()
    keys = keys[find_run_starts(keys)]
    offsets = np.searchsorted(keys, row_prefixes)
    hashes = mix64(keys << (64 - _SHINGLE_BITS))
    probe_sizes = np.ceil(np.diff(offsets) * math.nextafter(threshold, 0)).astype(
        np.int64
    )
    return (hashes, offsets), (
        hashes[concat_ranges(offsets[:-1], probe_sizes)],
        lengths_to_offsets(probe_sizes),
    )


def _find_candidate_buckets(
    distinct_texts: DataFrame, config: LSHForestConfig, prefix_length: int
) -> DataFrame:
    """Sort the trie paths and emit a ``bucket`` for each one that shares its prefix with another.

    Range partitioning spreads a skewed bucket across tasks. Paths at a batch boundary cannot be
    compared with the adjacent batch, so they are always emitted.
    """
    path_bytes = config.depth * _LABEL_BYTES
    prefix_bytes = 1 + prefix_length * _LABEL_BYTES

    def assign_buckets(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            data, offsets = flatten_bytes(batch["path"])
            prefixes = data.reshape(len(batch), -1)[:, :prefix_bytes]
            same_prefix = np.concatenate(
                [[True], (prefixes[1:] == prefixes[:-1]).all(axis=1), [True]]
            )
            candidate_idx = np.flatnonzero(same_prefix[:-1] | same_prefix[1:])
            bucket_ids = hash_spans(
                data, offsets[candidate_idx], np.full(len(candidate_idx), prefix_bytes)
            )
            yield pa.record_batch(
                {
                    "bucket": bucket_ids.view(np.int64),
                    "member": batch["member"].take(candidate_idx),
                }
            )

    paths = (
        F.concat(
            F.lit(bytes([tree])),
            F.substring("paths", tree * path_bytes + 1, path_bytes),
        )
        for tree in range(config.trees)
    )
    leaves = distinct_texts.select(F.explode(F.array(*paths)).alias("path"), "member")
    sorted_paths = leaves.repartitionByRange("path", "member").sortWithinPartitions(
        "path"
    )
    return map_batches(sorted_paths, assign_buckets, "bucket long, member long")
