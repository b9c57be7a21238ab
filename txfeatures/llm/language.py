"""Language identification using one character model per language, with calibrated rejection.

Spark counts the n-grams of all labelled texts. The size-bounded models are broadcast, and each
text is assigned the language with the lowest cross-entropy (bits per character). Each language's
rejection threshold is calibrated on held-out texts from that language and from other languages.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfeatures.llm.batches import (
    Batches,
    flatten_code_points,
    map_batches,
    numbers,
    lengths_to_offsets,
    slice_batches,
)
from txfeatures.llm.corpus import (
    select_keyed_texts,
    row_key,
    select_texts,
    sanitized_text,
    anti_join,
)
from txfeatures.llm.kneser_ney import (
    CharacterModel,
    compute_cross_entropies,
    extract_ngrams,
)
from txfeatures.workspace import Scratch

UNDETERMINED = "und"

_CALIBRATION_SAMPLE_MODULUS = 10
_MIN_CALIBRATION_TEXTS = 5
_COUNT_BATCH_BYTES = 1 << 20

# Tolerance above a language's base threshold, in length-adjusted median absolute deviations.
_MAX_DEVIATIONS = 4


@dataclass(frozen=True)
class Calibration:
    """One model's median cross-entropy on in-language (``own``) and ``foreign`` texts.

    An in-language text of n characters typically differs from the median by
    ``deviation / sqrt(n)``.
    """

    own: float
    foreign: float
    deviation: float


@dataclass(frozen=True)
class LanguageIdentifier:
    order: int
    models: Mapping[str, CharacterModel]
    calibrations: Mapping[str, Calibration] = field(default_factory=dict)


def fit_language_identifier(
    labelled: DataFrame, order: int = 4, max_grams: int = 2_000_000
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    The models keep at most ``max_grams`` n-grams in total, ranked by relative frequency within
    their language, which bounds the data collected and broadcast. Rows are not deduplicated.
    """
    texts = labelled.select(
        F.col("lang").cast("string").alias("lang"), sanitized_text()
    )
    texts = texts.filter(F.col("lang").isNotNull())
    # Split on the text hash so duplicates cannot leak between the training and holdout sets.
    texts = texts.withColumn(
        "held", F.pmod(F.xxhash64("text"), _CALIBRATION_SAMPLE_MODULUS) == 0
    )
    with Scratch(labelled.sparkSession, "language") as scratch:
        counts = _collect_top_ngrams(
            scratch.store(_count_ngrams(texts, order)), max_grams
        )
        train_identifier = LanguageIdentifier(
            order, _build_models(counts, "not_held", order)
        )
        holdout_scores = _compute_entropies(
            texts.filter("held").drop("held"), train_identifier
        ).filter("has_letter")
        calibrations = _calibrate(
            scratch.store(holdout_scores), list(train_identifier.models)
        )
    return LanguageIdentifier(
        order, _build_models(counts, "count", order), calibrations
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``cross_entropy``, ``score`` and ``rejected`` per row.

    ``lang_pred`` is the language with the lowest cross-entropy, with ties broken by name. ``score``
    is the confidence, from 0 to 1, that the text is in that language; texts scoring below 0.5 are
    ``rejected``. A language with too few texts to calibrate never rejects. Null texts and texts
    with no letters get ``und`` with score 0 and are rejected. An identifier with no models predicts
    ``und`` for every text and rejects only those that are null or have no letters.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    return _predict_languages(select_texts(docs), identifier)


def drop_unidentified(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Keep the full rows that ``identify_languages`` does not reject, regardless of their ids."""
    rejected = _predict_languages(select_keyed_texts(docs), identifier).filter(
        "rejected"
    )
    return anti_join(docs, row_key(), rejected.select("row"))


def _predict_languages(texts: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Compute ``identify_languages`` for a DataFrame with any one key column and ``text``."""
    scored = _compute_entropies(texts, identifier)
    scored = scored.withColumn(
        "bits", F.when(F.col("has_letter"), F.array_min("entropies"))
    )
    best_idx = (F.array_position("entropies", F.col("bits")) - 1).cast("int")

    def get_for_best_model(values: list, element_type: str) -> Column:
        return F.get(F.lit(values).cast(f"array<{element_type}>"), best_idx)

    calibrations = [identifier.calibrations.get(lang) for lang in identifier.models]
    own_median, foreign_median, deviation = (
        get_for_best_model(
            [getattr(calibration, name, None) for calibration in calibrations], "double"
        )
        for name in ("own", "foreign", "deviation")
    )
    threshold = (
        own_median + foreign_median
    ) / 2 + _MAX_DEVIATIONS * deviation / F.sqrt("length")
    # The odds in favour of the language are 1:1 at the threshold and 99:1 at its own median.
    odds_against = F.pow(
        99.0,
        F.least(
            F.try_divide(F.col("bits") - threshold, threshold - own_median), F.lit(50.0)
        ),
    )
    score = (
        F.when(F.col("bits").isNull(), 0.0)
        .when(own_median.isNull(), 0.5)
        .otherwise(1 / (1 + odds_against))
    )
    lang = F.coalesce(
        get_for_best_model(list(identifier.models), "string"), F.lit(UNDETERMINED)
    )
    return scored.select(
        scored.columns[0],
        lang.alias("lang_pred"),
        F.col("bits").alias("cross_entropy"),
        score.alias("score"),
        (~F.col("has_letter") | (F.col("bits").isNotNull() & (score < 0.5))).alias(
            "rejected"
        ),
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\p{L}")


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count each ``gram`` per ``lang``, overall (``count``) and in training (``not_held``)."""

    def count_batch_ngrams(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _COUNT_BATCH_BYTES):
            batch = batch.filter(_has_letter(batch["text"]))
            for lang in pc.unique(batch["lang"]):
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                ngrams = extract_ngrams(lang_batch["text"], order)
                num_distinct = len(ngrams.distinct)
                total_counts = np.bincount(ngrams.at, minlength=num_distinct)
                holdout_codes = ngrams.at[
                    np.repeat(numbers(lang_batch["held"]), np.diff(ngrams.offsets))
                ]
                decoded = ngrams.distinct.tobytes().decode("utf-32-le")
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, num_distinct),
                        "gram": [
                            decoded[i : i + order]
                            for i in range(0, num_distinct * order, order)
                        ],
                        "count": total_counts,
                        "not_held": total_counts
                        - np.bincount(holdout_codes, minlength=num_distinct),
                    }
                )

    partial_counts = map_batches(
        texts, count_batch_ngrams, "lang string, gram string, count long, not_held long"
    )
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count"), F.sum("not_held").alias("not_held")
    )


def _collect_top_ngrams(counts: DataFrame, limit: int) -> pa.Table:
    if counts.count() > limit:
        totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        relative_freq = F.col("count") / F.col("total")
        counts = (
            counts.join(totals, "lang")
            .orderBy(relative_freq.desc(), "lang", "gram")
            .limit(limit)
        )
    return counts.toArrow()


def _build_models(
    counts: pa.Table, count_col: str, order: int
) -> dict[str, CharacterModel]:
    counts = counts.filter(pc.greater(counts[count_col], 0))
    models = {}
    for lang in sorted(pc.unique(counts["lang"]).to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        code_points, _ = flatten_code_points(lang_counts["gram"].combine_chunks())
        models[lang] = CharacterModel.from_counts(
            code_points.reshape(-1, order), lang_counts[count_col].to_numpy()
        )
    return models


def _compute_entropies(texts: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Replace ``text`` with ``length``, ``has_letter`` and its ``entropies`` under each model."""
    models = list(identifier.models.values())
    order = identifier.order
    key_field = texts.drop("text").schema[0]

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _COUNT_BATCH_BYTES):
            ngrams = extract_ngrams(batch["text"], order)
            entropies = (
                compute_cross_entropies(models, ngrams).ravel()
                if models
                else np.zeros(0)
            )
            offsets = lengths_to_offsets(np.full(len(batch), len(models))).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    key_field.name: batch[key_field.name],
                    "length": np.diff(ngrams.offsets),
                    "has_letter": _has_letter(batch["text"]),
                    "entropies": pa.ListArray.from_arrays(offsets, entropies),
                }
            )

    columns = "length long, has_letter boolean, entropies array<double>"
    return map_batches(
        texts,
        score_batches,
        f"{key_field.name} {key_field.dataType.simpleString()}, {columns}",
    )


def _calibrate(holdout_scores: DataFrame, langs: list[str]) -> dict[str, Calibration]:
    """Calibrate each model on the holdout set. Medians are robust to junk and mislabelled texts."""
    scores = holdout_scores.select(
        "lang", "length", F.posexplode("entropies").alias("model", "bits")
    )
    is_own_lang = F.col("lang") == F.get(F.lit(langs).cast("array<string>"), "model")
    own_entropy = F.when(is_own_lang, F.col("bits"))
    medians = scores.groupBy("model").agg(
        F.count(own_entropy).alias("texts"),
        F.percentile_approx(own_entropy, 0.5).alias("own"),
        F.percentile_approx(F.when(~is_own_lang, F.col("bits")), 0.5).alias("foreign"),
    )
    medians = {
        row.model: row
        for row in medians.collect()
        if row.texts >= _MIN_CALIBRATION_TEXTS
    }
    own_medians = [
        medians[model].own if model in medians else None for model in range(len(langs))
    ]
    own_median = F.get(F.lit(own_medians).cast("array<double>"), "model")
    scaled_deviation = F.abs(own_entropy - own_median) * F.sqrt("length")
    deviations = dict(
        scores.groupBy("model")
        .agg(F.percentile_approx(scaled_deviation, 0.5))
        .collect()
    )
    # Other languages may be absent or very similar, so use at least twice the in-language median.
    return {
        langs[model]: Calibration(
            row.own, max(row.foreign or 0, 2 * row.own), deviations[model]
        )
        for model, row in medians.items()
    }
