"""Forecast each user's next-day transaction count from their recent daily counts."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txfeatures import fs
from txfeatures.functions.clock import DAY, LOCAL_OFFSET, day_start_millis, floor_div
from txfeatures.operators.bounded import broadcast_if_small
from txfeatures.operators.running import running_over_points, total
from txfeatures.schemas import TIMESTAMP_MILLIS, USER
from txfeatures.workspace import materialize

# The model's features are the mean daily counts over these lookback windows. Each window is
# truncated to the length of the user's history.
LOOKBACK_DAYS = (1, 3, 7)


def daily_activity(transactions: DataFrame, day: date) -> DataFrame:
    """Return the ``count`` per user and active day before ``day``. The previous day has ``age`` 0."""
    cutoff = day_start_millis(day)
    age = (
        (cutoff + LOCAL_OFFSET) // DAY
        - 1
        - floor_div(F.col(TIMESTAMP_MILLIS) + LOCAL_OFFSET, DAY)
    )
    return (
        transactions.filter(F.col(TIMESTAMP_MILLIS) < cutoff)
        .groupBy(USER, age.alias("age"))
        .count()
    )


def _build_training_examples(activity: DataFrame) -> DataFrame:
    """Build ``label`` and ``inputs`` for each day after a user's first, omitting all-zero examples."""
    count, days_back = F.col("count"), F.col("back")
    exploded = activity.withColumn(
        "back", F.explode(F.lit(list(range(max(LOOKBACK_DAYS) + 1))))
    )
    user_days = exploded.groupBy(USER, (F.col("age") - days_back).alias("age")).agg(
        F.log1p(F.zeroifnull(F.sum(F.when(days_back == 0, count)))).alias("label"),
        F.array(
            *(
                F.sum(F.when(days_back.between(1, lookback), count))
                for lookback in LOOKBACK_DAYS
            )
        ).alias("sums"),
    )
    user_days = user_days.withColumn(
        "known", F.max("age").over(Window.partitionBy(USER)) - F.col("age")
    )
    features = (
        F.log1p(F.zeroifnull(F.col("sums")[index]) / F.least("known", F.lit(lookback)))
        for index, lookback in enumerate(LOOKBACK_DAYS)
    )
    return user_days.filter("known > 0").select(
        USER, "age", "label", F.array(*features).alias("inputs")
    )


def _count_user_days(activity: DataFrame) -> int:
    """Count the (user, day) pairs after each user's first day, over days with any user activity."""
    new_users = (
        activity.groupBy(USER).agg(F.max("age").alias("age")).groupBy("age").count()
    )
    active_days = activity.select("age").distinct().join(new_users, "age", "left")
    aggregates = {"known": total(F.col("count"), lag=1)}
    cumulative_users = running_over_points(
        active_days.withColumn("day", -F.col("age")), [], "day", aggregates
    )
    return cumulative_users.agg(F.zeroifnull(F.sum("known"))).first()[0]


@dataclass(frozen=True)
class Forecast:
    """A linear model of ln(1 + count). The default weights predict the previous day's count."""

    intercept: float = 0.0
    weights: tuple[float, ...] = (1.0, 0.0, 0.0)

    def predict(self, activity: DataFrame) -> DataFrame:
        """Return ``previous_count`` and ``predicted_count`` for each user in ``daily_activity``."""
        previous_count = F.zeroifnull(F.sum(F.when(F.col("age") == 0, F.col("count"))))
        users = activity.groupBy(USER).agg(previous_count.alias("previous_count"))
        features = (
            F.zeroifnull(F.col("inputs")[index]) for index in range(len(LOOKBACK_DAYS))
        )
        log_count = self.intercept + sum(
            weight * feature for weight, feature in zip(self.weights, features)
        )
        return users.join(
            _build_training_examples(activity).filter(F.col("age") == -1), USER, "left"
        ).select(
            USER,
            "previous_count",
            F.greatest(F.expm1(log_count), F.lit(0.0)).alias("predicted_count"),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        fs.write_json(spark, f"{model_dir}/forecast.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Forecast":
        params = fs.read_json(spark, f"{model_dir}/forecast.json")
        return cls(params["intercept"], tuple(params["weights"]))


def train(activity: DataFrame) -> Forecast:
    """Fit the model on every day with activity, using the history of the users seen before that day.

    User-days with no activity on the day or in its lookback window are identical, so they are
    collapsed into one weighted example.
    """
    active_days = broadcast_if_small(activity.select("age").distinct())
    examples = materialize(
        _build_training_examples(activity).join(active_days, "age").drop(USER, "age"),
        "examples",
    )
    if not (example_count := examples.count()):
        return Forecast()
    inactive_example = activity.sparkSession.range(1).select(
        F.lit(0.0),
        F.lit([0.0] * len(LOOKBACK_DAYS)),
        F.lit(float(_count_user_days(activity) - example_count)),
    )
    training_df = examples.withColumn("weight", F.lit(1.0)).union(inactive_example)
    regression = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")
    model = regression.fit(
        training_df.withColumn("features", array_to_vector("inputs"))
    )
    return Forecast(model.intercept, tuple(model.coefficients.toArray().tolist()))


def evaluate(
    predictions: DataFrame, transactions: DataFrame, day: date
) -> dict[str, float | None]:
    """Return the mean squared error in ln(1 + count) for the model and the previous-day baseline."""
    is_on_day = F.col(TIMESTAMP_MILLIS).between(
        day_start_millis(day), day_start_millis(day) + DAY - 1
    )
    with_actuals = predictions.join(
        transactions.filter(is_on_day).groupBy(USER).count(), USER, "left"
    )
    log_actual = F.log1p(F.zeroifnull("count"))
    errors = with_actuals.agg(
        F.avg((F.log1p("predicted_count") - log_actual) ** 2).alias("model_error"),
        F.avg((F.log1p("previous_count") - log_actual) ** 2).alias(
            "previous_day_error"
        ),
    )
    return errors.first().asDict()
