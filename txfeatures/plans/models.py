"""Model training and scoring plans. Trained models are saved and reloaded before scoring."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures import fs
from txfeatures.features.profiles import build_transaction_profiles
from txfeatures.features.requests import REQUEST_MILLIS
from txfeatures.models import anomalies, forecast, fraud, segments
from txfeatures.plans.settings import (
    LAST_ARCHIVED_DAY,
    SEED_CUTOFF_MILLIS,
    TRAINING_END_MILLIS,
)
from txfeatures.schemas import COUNT, USER
from txfeatures.sinks.commits import CommitLog
from txfeatures.sources.tables import Tables
from txfeatures.streaming.replay import replay_by_arrival
from txfeatures.streaming.seed import Seed
from txfeatures.streaming.serving import SCORED, start_scoring
from txfeatures.workspace import get_job_folder, materialize

log = logging.getLogger(__name__)


def fraud_model(
    spark: SparkSession,
    data_dir: str,
    training_end_millis: int = TRAINING_END_MILLIS,
    root: str = "",
) -> DataFrame:
    """Train on labelled requests before the cutoff and score all requests at or after it."""
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, root, "fraud_model")
    examples = fraud.examples(tables.read("score_requests"), tables.read("txn_archive"))
    examples = materialize(examples, "fraud-examples")
    is_training = F.col(REQUEST_MILLIS) < training_end_millis
    fraud.train(examples.filter(is_training)).save(spark, job_dir)

    score = fraud.FraudModel.load(spark, job_dir).score(F.col(COUNT), F.col("amount"))
    scored = examples.filter(~is_training).withColumn("score", score)
    _report_model_quality(spark, job_dir, fraud.evaluate(scored))
    return scored.select("request_id", COUNT, "score")


def stream_fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    cutoff_millis: int = SEED_CUTOFF_MILLIS,
    root: str = "",
) -> DataFrame:
    """Train on all labelled requests, then score the topic in micro-batches using live counts."""
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, root, "stream_fraud_scoring")
    archive = tables.read("txn_archive")
    subject = tables.subject()
    fraud.train(fraud.examples(tables.read("score_requests"), archive)).save(
        spark, job_dir
    )

    model = fraud.FraudModel.load(spark, job_dir)
    seed = Seed(archive, cutoff_millis)
    score_log = CommitLog(spark, f"{job_dir}/scores", SCORED)
    replay = replay_by_arrival(tables.read("txn_topic"), f"{job_dir}/replay")
    replay.feed(
        start_scoring(replay.stream, subject, model, seed, score_log.append, replay.run)
    )
    return score_log.read()


def user_segments(
    spark: SparkSession, data_dir: str, k: int = 5, root: str = ""
) -> DataFrame:
    """Cluster the users into ``k`` behavioural segments."""
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, root, "user_segments")
    archive = tables.read("txn_archive")
    profiles = materialize(build_transaction_profiles(archive), "profiles")
    segments.train(profiles, k).save(spark, job_dir)
    assignments = segments.assign(profiles, segments.Segments.load(spark, job_dir))
    return assignments.select(USER, COUNT, "segment", "distance")


def activity_forecast(
    spark: SparkSession, data_dir: str, day: date = LAST_ARCHIVED_DAY, root: str = ""
) -> DataFrame:
    """Predict each user's transaction count on ``day`` from the preceding days."""
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, root, "activity_forecast")
    archive = tables.read("txn_archive")
    activity = materialize(forecast.daily_activity(archive, day), "activity")
    forecast.train(activity).save(spark, job_dir)
    predictions = forecast.Forecast.load(spark, job_dir).predict(activity)
    _report_model_quality(spark, job_dir, forecast.evaluate(predictions, archive, day))
    return predictions


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every archived transaction by its deviation from the user's typical behaviour."""
    return anomalies.rank_anomalies(Tables(spark, data_dir).read("txn_archive"))


def _report_model_quality(spark: SparkSession, folder: str, quality: dict) -> None:
    fs.write_json(spark, f"{folder}/quality.json", quality)
    log.info("the model in %s reached %s", folder, quality)
