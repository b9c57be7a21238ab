import random
from itertools import combinations
from string import ascii_lowercase

from tests.llm.corpora import (
    documents,
    mutate_text,
    jaccard,
    find_component_roots,
    generate_text,
)
from tests.making import collect_sorted_rows
from txfeatures.llm.lines import LshConfig, duplicate_lines, remove_duplicate_lines


def shingles(line: str) -> set:
    return {line[i : i + 5].lower() for i in range(max(len(line) - 4, 1))}


def brute_force_line_dedup(rows):
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in rows}
    shingle_sets = {
        line.strip(): shingles(line.strip())
        for lines in lines_by_doc.values()
        for line in lines
    }
    candidate_pairs = (
        pair
        for pair in combinations(shingle_sets, 2)
        if 0.5 < len(pair[0]) / len(pair[1] or ".") < 2
    )
    roots = find_component_roots(
        shingle_sets,
        (
            pair
            for pair in candidate_pairs
            if jaccard(shingle_sets[pair[0]], shingle_sets[pair[1]]) >= 0.8
        ),
    )
    seen_roots, results = set(), {}
    for doc_id, lines in sorted(lines_by_doc.items()):
        retained_lines = []
        for line in lines:
            if not line.strip() or roots[line.strip()] not in seen_roots:
                retained_lines.append(line)
            seen_roots.add(roots[line.strip()])
        results[doc_id] = (
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        )
    return sorted(results[doc_id] for doc_id, _ in rows)


def test_line_deduplication_matches_brute_force(spark):
    rng = random.Random(1)
    footer, mutated_line, long_line = (
        generate_text(rng, 25),
        generate_text(rng, 40),
        generate_text(rng, 50_000),
    )
    lines = [mutate_text(rng, footer, rng.randint(0, 4)) for _ in range(80)] + [
        footer
    ] * 100
    lines += [mutated_line := mutate_text(rng, mutated_line, 2) for _ in range(15)]
    lines += [generate_text(rng, rng.randint(1, 30)) for _ in range(100)]
    lines += ["", "", " \t", "ok", "OK\r", " ok", "no", "żółć 𝄞", "ŻÓŁĆ 𝄞"]
    lines += [long_line, mutate_text(rng, long_line, 9)]
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i : i + 6])) for i in range(0, len(lines), 6)]
    rows += [(-1, None), (-2, ""), *[(-3, "a repeated row\na repeated row")] * 2]
    deduplicated_df = remove_duplicate_lines(
        documents(spark, rows), LshConfig(bands=64, rows=4, block_rows=8)
    )
    assert collect_sorted_rows(deduplicated_df) == brute_force_line_dedup(rows)


def test_default_banding_maps_near_duplicates_to_retained_line(spark):
    rng = random.Random(2)
    lines = [generate_text(rng, 40) for _ in range(200)]
    rows = [
        (None, "\n".join(lines)),
        (2, "\n".join(mutate_text(rng, line, 1) for line in lines)),
    ]
    assert collect_sorted_rows(duplicate_lines(documents(spark, rows))) == [
        (2, i, None, i) for i in range(200)
    ]


def test_default_banding_has_high_recall_at_similarity_threshold(spark):
    rng = random.Random(3)
    lines = ["".join(rng.choices(ascii_lowercase, k=64)) for _ in range(5000)]
    pairs = [(line, line[:52]) for line in lines if len(shingles(line)) == 60]
    duplicates_df = duplicate_lines(documents(spark, enumerate(map("\n".join, pairs))))
    assert duplicates_df.count() >= 0.998 * len(pairs)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_duplicate_lines(documents(spark, []))) == []
