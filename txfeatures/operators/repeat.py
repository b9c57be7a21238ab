"""Replicate rows according to a count column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.session import shuffle_partitions


def replicate_rows(df: DataFrame, count_col: str, piece: int = 10_000) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Large counts are split into chunks of at most ``piece`` copies to distribute them across tasks.
    """
    copy_count = F.col(count_col)
    chunk_start = F.explode(F.sequence(F.lit(0), copy_count - 1, F.lit(piece)))
    chunks = df.filter(copy_count > 0).withColumn("_start", chunk_start)
    repartitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), *chunks.columns
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least(copy_count - F.col("_start"), F.lit(piece)))
    )
    return repartitioned.withColumn("_copy", copy_index).drop(
        count_col, "_start", "_copy"
    )
