"""Writers for analyst-facing catalog tables and tables partitioned by day."""

from pyspark.sql import DataFrame

from txfeatures import fs
from txfeatures.sinks.folders import WRITERS_PER_PARTITION, rebalance_for_write


def save_catalog_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Save ``df`` under ``root`` as the catalog table ``name`` and return that table.

    Writes alternate between two directories, so in-flight queries on the previous version can
    finish and old versions do not accumulate.
    """
    spark = df.sparkSession
    versions_dir = f"{root}/{name}-turns"
    version = len(fs.list_dir(spark, versions_dir))
    df.write.saveAsTable(
        name, "parquet", "overwrite", path=f"{root}/{name}-{version % 2}"
    )
    fs.make_dirs(spark, f"{versions_dir}/{version}")
    return spark.table(name)


def replace_days(df: DataFrame, path: str) -> None:
    """Overwrite the ``event_day`` partitions present in ``df``, leaving the others unchanged."""
    writer = rebalance_for_write(
        df, ["event_day"], WRITERS_PER_PARTITION["day"]
    ).write.partitionBy("event_day")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
