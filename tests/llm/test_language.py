import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import SYLLABLES, documents, generate_text
from tests.making import collect_sorted_rows
from txfeatures.llm import language
from txfeatures.llm.kneser_ney import (
    CharacterModel,
    compute_cross_entropies,
    extract_ngrams,
)

# Synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "en": SYLLABLES,
    "de": "sch ein ung ich ver keit ü ä ge be zu en er ch".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}
UNSEEN_LANGUAGE_SYLLABLES = "kä yy ll aa ii uo ss kk pp vä".split()


def reference_kneser_ney_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / 65536
    lower_order_prob = reference_kneser_ney_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    num_singletons, num_doubletons = (
        list(counts.values()).count(frequency) for frequency in (1, 2)
    )
    discount = min(
        max((num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2), 0.1), 0.9
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def trigrams(text: str) -> list[str]:
    return [f"  {text} "[i : i + 3] for i in range(len(text) + 1)]


def test_model_probabilities_match_reference_and_sum_to_one():
    counts = Counter(trigrams(generate_text(random.Random(1), 200)))
    code_points = np.array([[*map(ord, ngram)] for ngram in counts], np.uint32)
    model = CharacterModel.from_counts(code_points, np.array([*counts.values()]))
    texts = ["Thaner onre", "q𝄞x", ""]
    expected = [
        np.mean(
            [
                -math.log2(reference_kneser_ney_probability(counts, ngram))
                for ngram in trigrams(text.lower())
            ]
        )
        for text in texts
    ]
    assert compute_cross_entropies([model], extract_ngrams(pa.array(texts), 3))[
        :, 0
    ] == pytest.approx(expected)
    for context in ("th", "qh", "qq"):
        ngrams = np.array(
            [[*map(ord, context), code_point] for code_point in range(65536)], np.uint32
        )
        assert model.probabilities(ngrams).sum() == pytest.approx(1)


def generate_labelled_rows(seed: int, num_rows: int) -> list[tuple]:
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES_BY_LANGUAGE), k=num_rows)
    texts = (
        generate_text(rng, rng.randint(3, 80), SYLLABLES_BY_LANGUAGE[lang])
        for lang in langs
    )
    return list(zip(range(num_rows), texts, langs))


@pytest.fixture(scope="module")
def training(spark):
    edge_case_rows = [
        (-1, None, "en"),
        (-2, "", "xx"),
        (-3, "123", "yy"),
        (None, "thaner", None),
    ] * 2
    return documents(spark, generate_labelled_rows(5, 600) + edge_case_rows, "lang")


@pytest.fixture(scope="module")
def identifier(training):
    return language.fit_language_identifier(training)


def test_identifies_and_accepts_held_out_texts(spark, identifier):
    rows = [
        *generate_labelled_rows(6, 300),
        (999, generate_text(random.Random(7), 400_000), "en"),
    ]
    predictions_df = language.identify_languages(
        documents(spark, rows, "lang"), identifier
    )
    assert sorted(identifier.models) == sorted(SYLLABLES_BY_LANGUAGE)
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == [
        (doc_id, lang) for doc_id, _, lang in rows
    ]
    assert predictions_df.filter("rejected OR score NOT BETWEEN 0.5 AND 1").isEmpty()


def test_rejects_unseen_languages_and_texts_without_letters(spark, identifier):
    rng = random.Random(8)
    rows = [
        (1, generate_text(rng, 40, UNSEEN_LANGUAGE_SYLLABLES)),
        (2, None),
        (3, ""),
        (4, "12 + 3 ²"),
        (5, "漢字" * 20),
    ]
    docs = documents(
        spark,
        [*rows, *[(6, generate_text(rng, 40).upper().replace(" ", "\r\n\t"))] * 2],
    )
    predictions = collect_sorted_rows(
        language.identify_languages(docs, identifier), "doc_id", "lang_pred", "score"
    )
    assert predictions[1:4] == [(2, "und", 0.0), (3, "und", 0.0), (4, "und", 0.0)]
    assert all(
        lang in SYLLABLES_BY_LANGUAGE and 0 <= score < 0.5
        for _, lang, score in (predictions[0], predictions[4])
    )
    filtered_df = language.drop_unidentified(docs, identifier)
    assert collect_sorted_rows(filtered_df, "doc_id", "size") == [(6, "own")] * 2


def test_max_grams_keeps_most_frequent_ngrams_per_language(spark, training):
    pruned_identifier = language.fit_language_identifier(training, max_grams=900)
    assert (
        sum(
            len(model.levels[-1][0].hashes)
            for model in pruned_identifier.models.values()
        )
        == 900
    )
    rows = generate_labelled_rows(9, 60)
    predictions_df = language.identify_languages(
        documents(spark, rows, "lang"), pruned_identifier
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == [
        (doc_id, lang) for doc_id, _, lang in rows
    ]


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same text", "b"), (2, "same text", "a")], "lang")
    predictions_df = language.identify_languages(
        docs, language.fit_language_identifier(docs)
    )
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "rejected")
        == [("a", False)] * 2
    )


def test_untrained_identifier_rejects_only_texts_without_letters(spark):
    untrained_identifier = language.fit_language_identifier(
        documents(spark, [], "lang")
    )
    predictions_df = language.identify_languages(
        documents(spark, [(1, "text"), (2, None)]), untrained_identifier
    )
    assert collect_sorted_rows(predictions_df) == [
        (1, "und", None, 0.0, False),
        (2, "und", None, 0.0, True),
    ]
    assert (
        collect_sorted_rows(
            language.identify_languages(documents(spark, []), untrained_identifier)
        )
        == []
    )
