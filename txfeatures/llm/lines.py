"""Exact and near-duplicate line removal across a corpus, using MinHash LSH."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfeatures.llm.batches import (
    Batches,
    flatten_bytes,
    map_batches,
    numbers,
    find_run_starts,
    iter_run_bounds,
    slice_batches,
    align_batches_to_groups,
)
from txfeatures.llm.corpus import (
    replace_row_key_with_doc_id,
    select_keyed_texts,
    with_findings,
)
from txfeatures.llm.hashing import mix64
from txfeatures.llm.minhash import MinHasher, character_shingles
from txfeatures.llm.verification import SimilarityConfig, cluster_similar_texts
from txfeatures.operators.bounded import broadcast_if_small
from txfeatures.operators.skew import lookup_join
from txfeatures.session import shuffle_partitions
from txfeatures.workspace import Scratch, materialize

_WHITESPACE = " \t\v\f\r"
_ENTRY_BATCH_SIZE = 1 << 19

# Two 64-bit hashes identify a line. The first alone only yields candidates, which are verified.
_LINE_KEYS = ["member", "check"]

# The upper 32 bits of a bucket id are its lane, so a shuffled entry needs only the lower 32.
_COMPACT_ENTRY_DTYPE = np.dtype([("bucket", "<u4"), ("member", "<u8")])


@dataclass(frozen=True)
class LshConfig:
    """LSH settings. Default recall is 99.9% at the threshold and 99.999% at similarity 0.85."""

    threshold: float = 0.8
    characters: int = 5
    bands: int = 32
    rows: int = 7
    block_rows: int = SimilarityConfig.block_rows

    @property
    def similarity(self) -> SimilarityConfig:
        shingle_fn = partial(character_shingles, width=self.characters)
        return SimilarityConfig(shingle_fn, self.threshold, self.block_rows)


def duplicate_lines(docs: DataFrame, config: LshConfig = LshConfig()) -> DataFrame:
    """Return duplicate lines: ``doc_id``, 0-based ``line_no``, ``keep_id`` and ``keep_line_no``.

    Two trimmed lines match if the similarity of their lowercase character shingle sets reaches the
    threshold. Each connected component keeps the first line of its lowest ``doc_id``. A line
    shorter than a shingle counts as one shingle. Blank lines are always kept. Duplicate rows count
    as one document and have the same lines removed. Different texts are different documents, even
    if their ids are equal or null; the text hash then breaks the tie.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    return replace_row_key_with_doc_id(_find_duplicates(docs, config))


def remove_duplicate_lines(
    docs: DataFrame, config: LshConfig = LshConfig()
) -> DataFrame:
    """Drop each row's ``duplicate_lines``; return ``doc_id``, ``n_lines``, ``n_removed``, ``text``.

    A null or empty text counts as one blank line and is returned as an empty string.
    """
    duplicates = _find_duplicates(docs, config).select("row", "line_no")
    annotated = replace_row_key_with_doc_id(
        with_findings(select_keyed_texts(docs), duplicates, "row", "removed")
    )
    annotated = annotated.withColumn("lines", F.split("text", "\n"))
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed.line_no"
    )
    return annotated.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("removed").cast("long").alias("n_removed"),
        F.array_join(
            F.transform(kept_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
        ).alias("text"),
    )


def _find_duplicates(docs: DataFrame, config: LshConfig) -> DataFrame:
    """Compute ``duplicate_lines``, keyed by ``row``."""
    lines = _split_lines(docs)
    with Scratch(docs.sparkSession, "lines") as scratch:
        occurrences = scratch.store(
            _with_check_hash(lines).select("row", "line_no", *_LINE_KEYS)
        )

        def fetch_texts(members: DataFrame) -> DataFrame:
            texts = lines.select("member", "text").join(
                broadcast_if_small(members), "member"
            )
            return texts.dropDuplicates(["member"])

        buckets = _find_shared_buckets(
            lines.select("member", "text"), config, occurrences.count()
        )
        texts, roots = cluster_similar_texts(
            buckets, fetch_texts, config.similarity, scratch
        )
        clusters = (
            _with_check_hash(texts).select(*_LINE_KEYS).join(roots, "member", "left")
        )
        clusters = clusters.withColumn("root", F.coalesce("root", "member"))

        first_occurrences = scratch.store(
            _find_first_occurrences(occurrences, clusters, scratch)
        )
        joined = lookup_join(occurrences, first_occurrences, _LINE_KEYS, "inner")
        duplicates = joined.filter(F.struct("row", "line_no") != F.col("first")).select(
            "row",
            "line_no",
            F.col("first.row.doc_id").alias("keep_id"),
            F.col("first.line_no").alias("keep_line_no"),
        )
        return materialize(duplicates, "duplicate-lines")


def _split_lines(docs: DataFrame) -> DataFrame:
    exploded = F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    lines = select_keyed_texts(docs).select("row", exploded)
    lines = lines.withColumn("text", _trim_line(F.col("text"))).filter(
        F.col("text") != ""
    )
    return lines.withColumn("member", F.xxhash64("text"))


def _trim_line(line: Column) -> Column:
    """Trim whitespace, calling ``btrim`` only when needed because it indexes every character."""
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE)
    )
    return F.when(needs_trim, F.btrim(line, F.lit(_WHITESPACE))).otherwise(line)


def _with_check_hash(lines: DataFrame) -> DataFrame:
    return lines.withColumn("check", F.xxhash64(F.lit(1), "text"))


def _find_first_occurrences(
    occurrences: DataFrame, clusters: DataFrame, scratch: Scratch
) -> DataFrame:
    """Map each repeated or clustered line to the ``first`` occurrence in its duplicate group."""
    line_stats = occurrences.groupBy(*_LINE_KEYS).agg(
        F.min(F.struct("row", "line_no")).alias("first"), F.count("*").alias("copies")
    )
    line_stats = line_stats.join(clusters, _LINE_KEYS, "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    line_stats = scratch.store(line_stats)
    clustered = line_stats.filter(F.col("root").isNotNull())
    first_per_cluster = clustered.groupBy("root").agg(F.min("first").alias("first"))
    near_duplicates = lookup_join(
        clustered.drop("first"), first_per_cluster, ["root"], "inner"
    )
    return near_duplicates.unionByName(
        line_stats.filter(F.col("root").isNull())
    ).select(*_LINE_KEYS, "first")


def _find_shared_buckets(
    lines: DataFrame, config: LshConfig, line_count: int
) -> DataFrame:
    """Return the ``bucket`` and ``member`` pairs of LSH buckets with multiple distinct lines.

    Nearly all buckets hold one line. To filter those out cheaply, entries are shuffled as packed
    binary values, one per *lane*: a range of buckets small enough to sort in memory. When lines
    already collide within a task, only one is sent to the bucket's lane, so hot buckets cause no skew.
    """
    hasher = MinHasher(config.bands * config.rows)
    multipliers = mix64(np.arange(1, hasher.size + 1, dtype=np.uint64)) | np.uint64(1)
    min_lanes = 4 * shuffle_partitions(lines.sparkSession)
    num_lanes = max(line_count * config.bands // _ENTRY_BATCH_SIZE, min_lanes)

    def assign_lanes(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * np.uint64(num_lanes) >> 32

    def build_entries(batch: pa.RecordBatch) -> np.ndarray:
        signatures = hasher.sign(*character_shingles(batch["text"], config.characters))
        band_hashes = mix64(
            (signatures * multipliers).reshape(-1, config.rows).sum(axis=1)
        )
        members = np.repeat(numbers(batch["member"]).view(np.uint64), config.bands)
        return np.column_stack(
            [assign_lanes(band_hashes) << 32 | band_hashes.astype(np.uint32), members]
        )

    def pack(batches: Batches) -> Batches:
        for entries in _rebatch_entries(
            map(build_entries, slice_batches(map(_deduplicate_batch, batches), "text"))
        ):
            representatives, collisions = _find_collisions(entries)
            yield _pack_entries(
                _compact_entries(representatives),
                representatives[:, 0] >> 32,
                known=False,
            )
            collisions = collisions[np.argsort(collisions[:, 1])]
            yield _pack_entries(collisions, assign_lanes(collisions[:, 1]), known=True)

    def unpack(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, ["lane"]):
            known = numbers(batch["known"])
            known_collisions = (
                flatten_bytes(batch["pack"].filter(known))[0]
                .view(np.uint64)
                .reshape(-1, 2)
            )
            representatives = _unpack_entries(batch.filter(~known))
            collisions = np.concatenate(
                [known_collisions, _find_collisions(representatives)[1]]
            ).view(np.int64)
            yield pa.record_batch(
                {"bucket": collisions[:, 0], "member": collisions[:, 1]}
            )

    packed = map_batches(lines, pack, "lane long, known boolean, pack binary")
    by_lane = packed.repartition("lane").sortWithinPartitions("lane")
    return map_batches(by_lane, unpack, "bucket long, member long").distinct()


def _deduplicate_batch(lines: pa.RecordBatch) -> pa.RecordBatch:
    return lines.take(np.unique(numbers(lines["member"]), return_index=True)[1])


def _rebatch_entries(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch)
        if size >= _ENTRY_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _find_collisions(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one entry per bucket, sorted, and all entries of buckets whose members differ."""
    entries = entries.take(np.argsort(entries[:, 0]), axis=0)
    starts = find_run_starts(entries[:, 0])
    member_differs = (entries[1:, 0] == entries[:-1, 0]) & (
        entries[1:, 1] != entries[:-1, 1]
    )
    has_collision = np.zeros(len(starts), bool)
    has_collision[
        np.searchsorted(starts, np.flatnonzero(member_differs), "right") - 1
    ] = True
    collision_indices = np.flatnonzero(
        np.repeat(has_collision, np.diff(starts, append=len(entries)))
    )
    return entries.take(starts, axis=0), entries.take(collision_indices, axis=0)


def _compact_entries(entries: np.ndarray) -> np.ndarray:
    compact = np.empty(len(entries), _COMPACT_ENTRY_DTYPE)
    compact["bucket"], compact["member"] = entries.T
    return compact


def _unpack_entries(packed: pa.RecordBatch) -> np.ndarray:
    """Restore full entries from the packed output of ``_compact_entries``."""
    data, offsets = flatten_bytes(packed["pack"])
    compact = data.view(_COMPACT_ENTRY_DTYPE)
    counts = np.diff(offsets) // _COMPACT_ENTRY_DTYPE.itemsize
    lanes = np.repeat(numbers(packed["lane"]).view(np.uint64), counts)
    return np.column_stack([lanes << 32 | compact["bucket"], compact["member"]])


def _pack_entries(
    entries: np.ndarray, lanes: np.ndarray, known: bool
) -> pa.RecordBatch:
    payloads = [entries[begin:end].tobytes() for begin, end in iter_run_bounds(lanes)]
    return pa.record_batch(
        {
            "lane": lanes[find_run_starts(lanes)].view(np.int64),
            "known": np.full(len(payloads), known),
            "pack": pa.array(payloads, pa.binary()),
        }
    )
