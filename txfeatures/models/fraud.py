"""Fraud scoring from transaction count and amount, for both batch and streaming jobs."""

import math
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures import fs
from txfeatures.features.requests import REQUEST_MILLIS, with_point_in_time_count
from txfeatures.functions.values import is_finite, abs_amount
from txfeatures.schemas import COUNT, USER
from txfeatures.workspace import cached

LABEL = "is_fraud"

# Loss = mean log loss + L2_PENALTY / 2 * sum of squared weights.
L2_PENALTY = 0.001


def _feature_columns(count: Column, amount: Column) -> tuple[Column, Column]:
    return F.log1p(count), F.log1p(abs_amount(amount))


@dataclass(frozen=True)
class FraudModel:
    """A logistic regression. Unless trained on both classes, it is unfitted and predicts a base rate."""

    intercept: float
    count_weight: float = 0.0
    amount_weight: float = 0.0
    is_fitted: bool = False

    def score(self, count: Column, amount: Column) -> Column:
        """Return the fraud probability, or null if the amount is not finite."""
        log_count, log_amount = _feature_columns(count, amount)
        margin = (
            self.intercept
            + self.count_weight * log_count
            + self.amount_weight * log_amount
        )
        return F.when(is_finite(amount), 1 / (1 + F.exp(-margin)))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        fs.write_json(spark, f"{model_dir}/fraud_model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "FraudModel":
        return cls(**fs.read_json(spark, f"{model_dir}/fraud_model.json"))


def examples(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Return distinct requests with a user, timestamp and finite amount, plus their point-in-time count."""
    valid_requests = requests.dropna(subset=[USER, REQUEST_MILLIS]).filter(
        is_finite(F.col("amount"))
    )
    return with_point_in_time_count(valid_requests, archive)


def train(df: DataFrame, l2_penalty: float = L2_PENALTY) -> FraudModel:
    """Fit the model on the rows from ``examples`` that are labelled 0 or 1."""
    features = array_to_vector(
        F.array(*_feature_columns(F.col(COUNT), F.col("amount")))
    )
    with cached(
        _filter_labelled(df).select(LABEL, features.alias("features"))
    ) as labelled:
        fraud_count, non_fraud_count = _count_labels(labelled)
        if not (fraud_count and non_fraud_count):
            return FraudModel(
                intercept=math.log((fraud_count + 1) / (non_fraud_count + 1))
            )
        regression = LogisticRegression(
            labelCol=LABEL, regParam=l2_penalty, standardization=False
        )
        model = regression.fit(labelled)
    return FraudModel(
        model.intercept, *model.coefficients.toArray().tolist(), is_fitted=True
    )


def evaluate(scored: DataFrame) -> dict[str, float | None]:
    """Return the label counts and the ROC AUC, which is None unless both classes are present."""
    labelled = _filter_labelled(scored)
    fraud_count, non_fraud_count = _count_labels(labelled)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol=LABEL)
    auc = evaluator.evaluate(labelled) if fraud_count and non_fraud_count else None
    return {"frauds": fraud_count, "others": non_fraud_count, "area_under_roc": auc}


def _filter_labelled(df: DataFrame) -> DataFrame:
    return df.filter(F.col(LABEL).isin(0, 1))


def _count_labels(labelled: DataFrame) -> tuple[int, int]:
    return tuple(
        labelled.agg(
            F.count_if(F.col(LABEL) == 1), F.count_if(F.col(LABEL) == 0)
        ).first()
    )
