"""All addresses, numbers and identifiers here are synthetic test data."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, generate_text
from tests.making import collect_sorted_rows
from txfeatures.llm import personal_data
from txfeatures.llm.identifiers import find_mentions


def is_card(found: str) -> bool:
    digits = [*map(int, re.findall("[0-9]", found))][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 10 <= sum(map(str.isdigit, found)) <= 15,
    ),
}
FRAGMENTS = [*"a_@.-+ (0é𝄞٣\n", "a@b.c", "1.2.3.4", "256", "0001"]
FRAGMENTS += ["4111 1111 1111 1111", "+1 555 010 99"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_rules_match_reference_regexes(text):
    expected = {
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    }
    assert {mention for mention in find_mentions(text) if mention.kind} == expected


@pytest.mark.parametrize("unit", ["a", "7", "7 ", "a.", "+1", "a@"])
def test_finds_email_after_long_repeated_prefix(unit):
    text = unit * 200_000 + " ; x@y.example"
    assert (len(text) - 11, len(text), "email") in find_mentions(text)


@pytest.fixture(scope="module")
def texts():
    seeds = [
        f"Please ring me on +1 555 010 {number:04d} today" for number in range(200)
    ]
    # Local numbers appear first in the pattern learned from the seeds, then in a new pattern.
    local_phones = [f"ring me on 0171/99{number:04d} today" for number in range(30)]
    faxes = [f"Telefax: 0171/99{number:04d}" for number in range(30)]
    orders = [f"Order number 44{number:04d} shipped" for number in range(30)]
    duplicates = ["Invoice a@b.example"] * 50
    return [
        *seeds,
        *local_phones,
        *faxes,
        *orders,
        *duplicates,
        "Telefax: 089-777000",
        "Invoice 123456",
    ]


def test_bootstrapped_patterns_find_unseen_identifiers(spark, texts):
    spans = personal_data.personal_data_spans(
        documents(spark, enumerate(texts))
    ).collect()
    learned_spans = {
        texts[row.doc_id][row.start : row.end]: row for row in spans if not row.by_rule
    }
    assert set(learned_spans) == {
        "089-777000",
        *(f"0171/99{number:04d}" for number in range(30)),
    }
    assert {row.kind for row in learned_spans.values()} == {"phone"}
    assert (
        0.7
        <= learned_spans["089-777000"].confidence
        < learned_spans["0171/990000"].confidence
        < 1
    )
    assert sum(row.by_rule for row in spans) == 250


def test_redaction_learns_new_kind_from_seeds_and_handles_edge_cases(spark):
    seeds = [(f"P-{number:05d}", "patient") for number in range(12)]
    long_text = generate_text(random.Random(1), 150_000)
    rows = [
        (0, ", ".join(f"patient file {value}" for value, _ in seeds)),
        (1, None),
        (2, ""),
    ]
    rows += [(3, "𝄞 patient file X9/4471."), *[(4, "at 10.0.0.1@h.example!")] * 2]
    rows += [(5, f"{long_text} 10.0.0.1"), (None, "4111-1111-1111-1111")]
    seeds_df = spark.createDataFrame(seeds, "value string, kind string")
    assert collect_sorted_rows(
        personal_data.redact_personal_data(documents(spark, rows), seeds=seeds_df)
    ) == [
        (None, "[CARD]"),
        (0, ", ".join(["patient file [PATIENT]"] * 12)),
        (1, ""),
        (2, ""),
        (3, "𝄞 patient file [PATIENT]."),
        *[(4, "at [EMAIL]!")] * 2,
        (5, f"{long_text} [IP]"),
    ]


def test_empty_table_has_no_spans(spark):
    assert (
        collect_sorted_rows(personal_data.find_personal_data(documents(spark, [])))
        == []
    )
