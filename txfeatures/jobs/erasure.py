"""Erase user data from the archive, the history and the key-value store."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.functions.buckets import bucket_of
from txfeatures.operators.skew import lookup_stored
from txfeatures.schemas import USER
from txfeatures.sinks.folders import write_partitioned
from txfeatures.sinks.history import History
from txfeatures.sinks.store import Store
from txfeatures.workspace import materialize

USER_KEY = "user_key"


def erase_users(
    user_keys_df: DataFrame,
    archive_df: DataFrame,
    history: History,
    store: Store,
    root: str,
) -> tuple[str, History]:
    """Erase the users in ``user_keys_df``, a single column of IDs as plain decimal strings.

    Their keys are deleted from the store. Filtered copies of the archive and history are written
    under ``root`` in the history's layout and returned, so an interrupted run leaves the originals
    intact and a rerun overwrites its output. Deleting the original files is left to their owner.
    """
    user_keys_df = materialize(
        user_keys_df.toDF(USER_KEY).dropna().distinct(), "erased-keys"
    )

    def exclude_erased_users(df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn(USER_KEY, F.col(USER).cast("string"))
        return lookup_stored(keyed_df, user_keys_df, [USER_KEY], "left_anti").drop(
            USER_KEY
        )

    bucketed_df = archive_df.withColumn("bucket", bucket_of(F.col("source_file")))
    new_archive_path = write_partitioned(
        exclude_erased_users(bucketed_df), root, "archive", history.layout
    )
    new_history = history.copy(f"{root}/history", exclude_erased_users)
    tombstones_df = user_keys_df.toDF("store_key").withColumn(
        "store_value", F.lit(None).cast("string")
    )
    store.apply(tombstones_df, f"erasure-{uuid.uuid4().hex}")
    return new_archive_path, new_history
