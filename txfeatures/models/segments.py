"""Behavioural segmentation: k-means on transaction count, counterpart count and debit share."""

from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures import fs
from txfeatures.operators.bounded import collect_small
from txfeatures.schemas import COUNT
from txfeatures.session import run_concurrently
from txfeatures.workspace import cached

Point = list[float]


def _feature_columns() -> list[Column]:
    return [F.log1p(COUNT), F.log1p("counterpart_count"), F.col("debit_share")]


@dataclass(frozen=True)
class Segments:
    """Feature standardisation parameters and the segment centroids in standardised space."""

    means: Point
    deviations: Point
    centres: list[Point] = field(default_factory=list)

    def coordinates(self) -> list[Column]:
        return [
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in zip(
                _feature_columns(), self.means, self.deviations
            )
        ]

    def nearest(self) -> Column:
        """Return the index of the segment whose centroid is closest to the user."""
        distances = self.distances()
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

    def distances(self) -> Column:
        """Return the user's Euclidean distance to each centroid."""
        point = self.coordinates()
        distance_cols = (
            F.sqrt(sum((x - c) ** 2 for x, c in zip(point, centroid)))
            for centroid in self.centres
        )
        return F.array(*distance_cols).cast("array<double>")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        fs.write_json(spark, f"{model_dir}/segments.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Segments":
        return cls(**fs.read_json(spark, f"{model_dir}/segments.json"))


def train(profiles: DataFrame, k: int = 5, num_runs: int = 4) -> Segments:
    """Fit ``k`` segments to the output of ``build_transaction_profiles``, keeping the best run.

    Many users have identical features, so points are deduplicated and weighted by their count.
    """
    means, stddevs = profiles.agg(
        F.array(*map(F.avg, _feature_columns())),
        F.array(*map(F.stddev_pop, _feature_columns())),
    ).first()
    scaler = Segments(means, stddevs)
    point_counts = profiles.groupBy(
        F.array(*scaler.coordinates()).alias("point")
    ).count()
    with cached(
        point_counts.withColumn("features", array_to_vector("point"))
    ) as points:
        first_rows = points.select("point").take(k + 1)
        if len(first_rows) <= k:
            return replace(scaler, centres=sorted(row.point for row in first_rows))
        estimators = [
            KMeans(k=k, weightCol="count", seed=seed, tol=0.01)
            for seed in range(num_runs)
        ]
        models = run_concurrently(
            points.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
        )
    best_model = min(
        models,
        key=lambda model: (-len(model.clusterCenters()), model.summary.trainingCost),
    )
    return replace(
        scaler,
        centres=sorted(centroid.tolist() for centroid in best_model.clusterCenters()),
    )


def assign(profiles: DataFrame, model: Segments) -> DataFrame:
    """Add each user's ``segment`` and their ``distance`` from the mean of its current members."""
    assigned = profiles.withColumn("segment", model.nearest())
    centroid = F.array(*map(F.avg, model.coordinates()))
    centroids = dict(
        collect_small(assigned.groupBy("segment").agg(centroid), "segments")
    )
    updated_model = replace(
        model,
        centres=[
            centroids.get(i, original) for i, original in enumerate(model.centres)
        ],
    )
    return assigned.withColumn("distance", F.get(updated_model.distances(), "segment"))
