"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators also use, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """
    anchor bucket bytes content copies count digest dropped epoch key kind label lines lot member
    other_doc_id other_source owner range root row rule run size spans start weight
""".split()

SYLLABLES = "th an er on re in ed nd ha at en es of or nt ea ti to it st".split()


def words(rng: random.Random, num_words: int, syllables=SYLLABLES) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, syllables=SYLLABLES) -> str:
    return " ".join(words(rng, num_words, syllables))


def mutate_text(rng: random.Random, text: str, num_replacements: int) -> str:
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), num_replacements):
        tokens[i] = generate_text(rng, 1)
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, extra string columns and conflicting columns."""
    row_type = pa.struct(
        {"doc_id": pa.int64(), **dict.fromkeys(("text", *extra_columns), pa.string())}
    )
    table = pa.table(pa.RecordBatch.from_struct_array(pa.array(list(rows), row_type)))
    docs = spark.createDataFrame(table).repartition(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own")))


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / max(len(left) + len(right) - intersection_size, 1)


def find_similar_pairs(sets: Mapping) -> list[tuple]:
    """Return all key pairs whose sets have a Jaccard similarity of at least 0.8.

    Uses prefix filtering, since such sets must share one of their rarest items.
    """
    frequency = Counter(item for items in sets.values() for item in items)
    frequency_rank = {
        item: rank for rank, item in enumerate(sorted(frequency, key=frequency.get))
    }
    inverted_index, pairs = defaultdict(list), []
    for key, items in sets.items():
        prefix = sorted(items, key=frequency_rank.get)[
            : len(items) - int(0.8 * len(items)) + 1
        ]
        candidates = {
            candidate for item in prefix for candidate in inverted_index[item]
        }
        size_filtered = (
            candidate
            for candidate in candidates
            if 0.5 < len(sets[candidate]) / len(items) < 2
        )
        pairs += [
            (key, candidate)
            for candidate in size_filtered
            if jaccard(items, sets[candidate]) >= 0.8
        ]
        for item in prefix:
            inverted_index[item].append(key)
    return pairs


def find_component_roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[src], components[src]))
    return {node: min(component) for node, component in components.items()}
