"""Bootstrap streaming counts from the archive, which has history beyond the topic's retention."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures import fs
from txfeatures.features.counts import count_by_user_as_of
from txfeatures.schemas import TIMESTAMP_MILLIS
from txfeatures.streaming.runner import Run


@dataclass(frozen=True)
class Seed:
    """Archive counts up to a cutoff. The stream counts only later rows to avoid double counting."""

    archive: DataFrame
    cutoff_millis: int

    def counts(self) -> DataFrame:
        return count_by_user_as_of(self.archive, self.cutoff_millis)


def is_after_cutoff(seed: Seed | None) -> Column:
    """Return a predicate for streamed transactions that the seed does not cover."""
    return F.col(TIMESTAMP_MILLIS) > seed.cutoff_millis if seed else F.lit(True)


def pin_cutoff(spark: SparkSession, run: Run, seed: Seed | None) -> None:
    """Persist the cutoff and reject a change on restart, which would double-count or skip rows."""
    cutoff = seed.cutoff_millis if seed else None
    cutoff_path = run.table("cutoff")
    if not fs.exists(spark, cutoff_path):
        fs.write_json_atomic(spark, cutoff_path, cutoff)
    elif (saved_cutoff := fs.read_json(spark, cutoff_path)) != cutoff:
        raise ValueError(
            f"{run.checkpoint} was started with the cutoff {saved_cutoff}, not {cutoff}"
        )
