"""Split submissions into valid and rejected outputs without publishing them."""

from pyspark.sql import DataFrame

from txfeatures.operators import submissions
from txfeatures.sources.tables import read_parquet


def split_submissions(
    submissions_df: DataFrame, root: str
) -> tuple[DataFrame, DataFrame]:
    """Write typed valid submissions to ``root/valid`` and raw rejected ones to ``root/rejected``.

    Returns both outputs, read back from storage.
    """

    def write_and_read_back(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return read_parquet(df.sparkSession, f"{root}/{name}", df.schema)

    valid_df = submissions.valid(submissions_df)
    rejected_df = submissions.rejected(submissions_df)
    return write_and_read_back(valid_df, "valid"), write_and_read_back(
        rejected_df, "rejected"
    )
