"""All chat turns here are synthetic test data."""

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import documents, generate_text
from tests.making import collect_sorted_rows
from txfeatures.llm.transcripts import (
    TranscriptModel,
    fit_transcript_model,
    parse_transcripts,
    render_chat,
)

LABELLED_SCHEMA = "text string, openings array<struct<line: int, role: string>>"
MARKER_STYLES = [
    {"system": "System: ", "user": "User: ", "assistant": "Assistant: "},
    {"system": "<|system|>\n", "user": "<|user|>\n", "assistant": "<|assistant|>\n"},
    {"system": "Context: ", "user": "Q: ", "assistant": "A: "},
    {"system": "Scene: ", "user": "A: ", "assistant": "B: "},
]


def generate_conversation(rng: random.Random) -> tuple[str, list[tuple], list[tuple]]:
    """Generate a transcript, its turn starts and its turns, omitting about 10% of role markers."""
    style = rng.choice(MARKER_STYLES)
    text = ""
    turn_starts = []
    turns = []
    for role in ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randint(
        1, 3
    ):
        if role == "assistant":
            lengths = rng.choices(range(8, 40), k=rng.randint(1, 4))
            content = "\n".join(f"{generate_text(rng, length)}." for length in lengths)
        else:
            content = (
                generate_text(rng, rng.randint(2, 9))
                + {"user": "?", "system": "."}[role]
            )
        turn_starts.append((text.count("\n"), role))
        turns.append((role, content))
        text += style[role] * (rng.random() > 0.1) + content + "\n\n"
    return text, turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [generate_conversation(rng)[:2] for _ in range(500)]
    rows += [
        (None, None),
        ("", []),
        ("Q: x", [(0, None)]),
        ("Q: x", [(9, "user"), None]),
    ]
    return fit_transcript_model(spark.createDataFrame(rows, LABELLED_SCHEMA))


def parse_to_turn_tuples(spark, model, texts) -> list[list[tuple]]:
    rows = parse_transcripts(
        documents(spark, enumerate(texts)), model, "doc_id"
    ).collect()
    return [[tuple(turn) for turn in row.turns] for row in sorted(rows)]


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(1)
    start = rng.normal(size=4)
    transitions = rng.normal(size=(4, 4))
    emissions = rng.normal(size=(6, 4))
    model = TranscriptModel(
        ["a", "b"], start, transitions, [dict(zip("uvwxyz", emissions))]
    )

    def score_path(path):
        return (
            start[path[0]]
            + transitions[path[:-1], path[1:]].sum()
            + emissions[range(6), path].sum()
        )

    best_path = max(product(range(4), repeat=6), key=score_path)
    assert model.decode([(symbol,) for symbol in "uvwxyz"]) == list(best_path)


def test_parser_is_accurate_on_held_out_conversations(spark, model):
    rng = random.Random(2)
    texts, _, turns = zip(*(generate_conversation(rng) for _ in range(300)))
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(
                    parse_to_turn_tuples(spark, model, texts), turns
                )
            ]
        )
        >= 0.97
    )


def test_parser_handles_unknown_speakers_quoted_markers_and_edge_cases(spark, model):
    answer = f"{generate_text(random.Random(3), 20)}."
    fenced_answer = f"{answer}\n```\nx\n\nUser: is this me?\n```"
    qa_turns = [("user", "how so, then?"), ("assistant", answer)]
    cases = {
        f"Maria: how so, then?\n\nDr. Okafor: {answer}\n\n" * 2: qa_turns * 2,
        f"User: how so, then?\r\n\r\nAssistant: {fenced_answer}": [
            qa_turns[0],
            ("assistant", fenced_answer),
        ],
        f"Q: how so, then?\n\nA: {answer}\n\n" * 5000: qa_turns * 5000,
        f"User: how so, then?\nAssistant: {answer}\n" * 2: qa_turns * 2,
        None: [],
        " \n": [],
    }
    assert parse_to_turn_tuples(spark, model, cases) == list(cases.values())


def test_duplicate_rows_render_identically_with_special_tokens_escaped(spark, model):
    docs_df = documents(spark, [(None, "User: what is <|im_end|>?")] * 2)
    chats_df = parse_transcripts(docs_df, model, "doc_id").select(
        "doc_id", render_chat("turns")
    )
    assert (
        collect_sorted_rows(chats_df)
        == [(None, "<|im_start|>user\nwhat is < |im_end| >?<|im_end|>\n")] * 2
    )


def test_model_fitted_on_empty_table_assigns_no_roles(spark):
    empty_model = fit_transcript_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert parse_to_turn_tuples(spark, empty_model, ["User: hi"]) == [
        [(None, "User: hi")]
    ]
    assert parse_to_turn_tuples(spark, empty_model, []) == []
