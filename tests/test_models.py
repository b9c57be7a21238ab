"""Model tests using NumPy reference implementations, held-out labels and synthetic cases."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparing import run_sql
from tests.making import T0, make_archive_df, make_df, collect_sorted_rows
from txfeatures.functions.clock import DAY, HOUR, day_start_millis
from txfeatures.models import anomalies, forecast, fraud, segments
from txfeatures.plans import models
from txfeatures.plans.features_sql import USER_PROFILE_FEATURES
from txfeatures.plans.models_sql import FRAUD_EXAMPLES, SCORING_INPUTS
from txfeatures.plans.settings import TRAINING_END_MILLIS
from txfeatures.plans.shared_sql import EVENT_DAY
from txfeatures.schemas import COUNT, TRANSACTION_SCHEMA, USER

PROFILE_SCHEMA = f"{USER} int, {COUNT} long, counterpart_count long, debit_share double"


@pytest.fixture(scope="module", params=["stored", "awkward"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "stored":
        return str(data_root / "sf0.01")
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


def build_design_matrix(counts, amounts) -> np.ndarray:
    abs_amounts = np.abs(amounts.astype(float))
    return np.column_stack(
        [np.ones(len(counts)), np.log1p(counts), np.log1p(abs_amounts)]
    )


def predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-features @ weights))


def newton_fit(examples: pd.DataFrame, l2_penalty: float) -> np.ndarray:
    labeled = examples[examples.is_fraud.isin([0, 1])]
    features = build_design_matrix(labeled[COUNT], labeled.amount)
    weights = np.zeros(3)
    ridge = np.diag([0, l2_penalty, l2_penalty]) * len(labeled)
    for _ in range(30):
        p = predict_probabilities(features, weights)
        gradient = features.T @ (p - labeled.is_fraud) + ridge @ weights
        weights -= np.linalg.solve(
            features.T * (p * (1 - p)) @ features + ridge, gradient
        )
    return weights


def area_under_roc(labels: pd.Series, scores) -> float:
    is_fraud = (labels == 1).to_numpy()
    ranks = pd.Series(np.asarray(scores)).rank()[is_fraud]
    return (ranks.mean() - (is_fraud.sum() + 1) / 2) / (~is_fraud).sum()


def test_held_out_auc_is_comparable_to_unregularized_baseline(spark, data_dir):
    examples = run_sql(FRAUD_EXAMPLES, data_dir).to_pandas()
    weights = newton_fit(
        examples[examples.request_timestamp_millis < TRAINING_END_MILLIS], 0
    )
    scored = models.fraud_model(spark, data_dir).toPandas().merge(examples)
    assert scored.score.between(0, 1).all()
    held_out = scored[scored.is_fraud.isin([0, 1])]
    baseline_scores = predict_probabilities(
        build_design_matrix(held_out[COUNT], held_out.amount), weights
    )
    model_auc, baseline_auc = (
        area_under_roc(held_out.is_fraud, scores)
        for scores in (held_out.score, baseline_scores)
    )
    assert model_auc >= baseline_auc - 0.05


def test_streaming_scores_match_regularized_logistic_regression(spark, data_dir):
    weights = newton_fit(run_sql(FRAUD_EXAMPLES, data_dir).to_pandas(), 0.001)
    inputs = run_sql(SCORING_INPUTS, data_dir).to_pandas()
    scored = models.stream_fraud_scoring(spark, data_dir).toPandas().merge(inputs)
    assert len(scored) == len(inputs)
    assert (scored.score.notna() == np.isfinite(scored.amount)).all()
    finite = scored.dropna(subset="score")
    expected = predict_probabilities(
        build_design_matrix(finite.live_count, finite.amount), weights
    )
    assert np.abs(finite.score - expected).max() < 0.001


def test_single_class_training_falls_back_to_smoothed_base_rate(spark):
    train_df = spark.createDataFrame(
        [(1, 5.0, 0), (9, 1.0, 0), (4, 1.0, None), (4, 1.0, 2)],
        f"{COUNT} long, amount double, is_fraud int",
    )
    model = fraud.train(train_df)
    scored_df = train_df.withColumn("score", model.score(F.col(COUNT), F.col("amount")))
    assert not model.is_fitted
    assert [
        score for (score,) in collect_sorted_rows(scored_df, "score")
    ] == pytest.approx([0.25] * 4)
    assert fraud.evaluate(scored_df) == {
        "frauds": 0,
        "others": 2,
        "area_under_roc": None,
    }


def lloyd_cost(points: np.ndarray, rng: np.random.Generator) -> float:
    centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = squared_distances.argmin(axis=1)
        for segment in set(assignments):
            centroids[segment] = points[assignments == segment].mean(axis=0)
    return squared_distances.min(axis=1).sum()


def test_segment_inertia_is_comparable_to_k_means_with_restarts(spark, data_dir):
    profiles = run_sql(USER_PROFILE_FEATURES, data_dir).to_pandas()
    users = models.user_segments(spark, data_dir).toPandas().merge(profiles)
    assert len(users) == len(profiles)
    features = np.column_stack(
        [np.log1p(users[[COUNT, "counterpart_count"]]), users.debit_share]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = pd.DataFrame(points).groupby(users.segment).transform("mean").to_numpy()
    assert set(users.segment) == set(range(5))
    distances = np.linalg.norm(points - centroids, axis=1)
    assert users.distance.to_numpy() == pytest.approx(distances, abs=1e-6)
    rng = np.random.default_rng(0)
    assert (users.distance**2).sum() <= 1.3 * min(
        lloyd_cost(points, rng) for _ in range(10)
    )


@pytest.mark.parametrize(
    "counts", [[3], [1, 2, 3, 4, 5], [1, 10**6, 10**6 + 1, 10**6 + 2, 10**6 + 3, 10**9]]
)
def test_all_segments_are_used_given_enough_distinct_profiles(spark, counts):
    rows = [(user, count, 1, 0.5) for user, count in enumerate(counts * 3)]
    profiles_df = spark.createDataFrame(rows, PROFILE_SCHEMA)
    assigned_df = segments.assign(profiles_df, segments.train(profiles_df))
    pairs = collect_sorted_rows(assigned_df.select(COUNT, "segment").distinct())
    assert len(pairs) == len(counts)
    assert {segment for _, segment in pairs} == set(range(min(len(counts), 5)))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_previous_day_baseline(spark, data_root, scale):
    data_dir = str(data_root / scale)
    day_count_expr = f"count(*) FILTER ({EVENT_DAY} = '2024-12-31')"
    sql = f"SELECT user_id, {day_count_expr} AS n FROM txn_archive GROUP BY 1"
    users = models.activity_forecast(spark, data_dir).toPandas()
    users = users.merge(run_sql(sql, data_dir).to_pandas())
    model_msle, baseline_msle = (
        ((np.log1p(users[prediction_col]) - np.log1p(users.n)) ** 2).mean()
        for prediction_col in ("predicted_count", "previous_count")
    )
    assert model_msle <= baseline_msle


def test_forecast_ignores_future_data_and_matches_for_identical_histories(spark):
    day, rng = date(2024, 12, 31), random.Random(5)
    start = day_start_millis(day)
    past_events = [
        (rng.randrange(20), start - rng.randrange(1, 20 * DAY)) for _ in range(400)
    ]
    past_events += [(user + 100, ts) for user, ts in past_events] + [
        (50, 0),
        (51, -(2**63)),
    ]

    def fit_predict(rows):
        activity_df = forecast.daily_activity(make_archive_df(spark, rows), day)
        return dict(
            collect_sorted_rows(
                forecast.train(activity_df).predict(activity_df),
                USER,
                "predicted_count",
            )
        )

    predictions = fit_predict(past_events)
    assert fit_predict([*past_events, (1, start), (77, start + DAY)]) == pytest.approx(
        predictions
    )
    assert all(predictions[user] == predictions[user + 100] for user in range(20))
    assert all(0 <= count < math.inf for count in predictions.values())


def test_forecast_learns_from_year_old_history(spark):
    # Activity from about a year ago alternates between high-volume and low-volume days.
    day = date(2024, 12, 31)
    start = day_start_millis(day)
    past_events = [
        (1, start - days_ago * DAY)
        for days_ago in range(300, 400)
        for _ in range(1 + 19 * (days_ago % 2))
    ]
    rows = [*past_events, (2, start - 1), *[(3, start - 1)] * 20]
    model = forecast.train(forecast.daily_activity(make_archive_df(spark, rows), day))
    assert model.weights[0] < -0.3


def test_anomalies_are_scored_against_per_user_baselines(spark):
    rng = random.Random(6)

    def make_transaction(user, typical_amount, hour, counterpart):
        ts = T0 + rng.randrange(30) * DAY + hour * HOUR
        return user, ts, -typical_amount * rng.uniform(0.8, 1.2), "EUR", counterpart

    low_spender = (1, 10, 2, 30)
    high_spender = (2, 5000, 14, 40)
    normal_rows = [
        make_transaction(*profile)
        for profile in (low_spender, high_spender)
        for _ in range(300)
    ]
    outliers = {
        "amount_surprise": make_transaction(1, 5000, 2, 30),
        "hour_surprise": make_transaction(1, 10, 14, 30),
        "counterpart_surprise": make_transaction(1, 10, 2, 40),
    }
    nan_amount_row = (2, T0 + 14 * HOUR, math.nan, "", 40)
    tagged_outliers = [(*row[:3], name, row[4]) for name, row in outliers.items()]
    df = make_df(
        spark,
        [
            *normal_rows,
            *normal_rows[:5],
            *tagged_outliers,
            nan_amount_row,
            (3, 0, 0.0, "EUR", 1),
        ],
        TRANSACTION_SCHEMA,
    )

    ranked = anomalies.rank_anomalies(df).toPandas().sort_values("rank_no")
    assert len(ranked) == df.count()
    assert np.isfinite(ranked.score).all()
    assert (ranked.rank_no == ranked.score.rank(method="min", ascending=False)).all()
    top = ranked[ranked.user_id != 3].head(4).set_index("currency")[list(outliers)]
    assert top.idxmax(axis=1).to_dict() == {
        "": "amount_surprise",
        **{n: n for n in outliers},
    }
