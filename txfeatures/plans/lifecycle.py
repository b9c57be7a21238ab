"""Data lifecycle plans: producer schema upgrades and user erasure requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures import fs
from txfeatures.functions.avro import extract_schema_id
from txfeatures.functions.buckets import bucket_of
from txfeatures.jobs.erasure import USER_KEY, erase_users
from txfeatures.operators.skew import lookup_stored
from txfeatures.schemas import REGISTRY_ENTRY_SCHEMA, TRANSACTIONS_TOPIC, USER
from txfeatures.sinks.commits import CommitLog
from txfeatures.sinks.folders import FileLayout, read_partitioned, write_partitioned
from txfeatures.sinks.history import History
from txfeatures.sinks.store import TableStore
from txfeatures.sources.archive import read_archive, read_archive_with_merged_schema
from txfeatures.sources.registry import open_live_subject
from txfeatures.sources.tables import Tables
from txfeatures.streaming.files import start_archive
from txfeatures.streaming.live import get_latest_entries, start_counts
from txfeatures.streaming.replay import Replay
from txfeatures.workspace import get_job_folder, new_scratch_path


def stream_schema_upgrade(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Register each schema version while the archive and live count queries are running.

    Records are replayed in one batch per version, right after that version is registered. Records
    that no version can decode are quarantined. Returns every archived record with all its fields
    and its user's ``live_count``.
    """
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, root, "stream_schema_upgrade")
    full_subject = tables.subject()
    registry = CommitLog(spark, f"{job_dir}/registry", REGISTRY_ENTRY_SCHEMA)

    def register_versions(count: int) -> None:
        for schema_id in list(full_subject.writers)[:count]:
            if not registry.has(str(schema_id)):
                entry = tables.read("schema_versions").filter(
                    F.col("schema_id") == schema_id
                )
                registry.append(entry, str(schema_id))

    register_versions(1)
    schema_ids = F.lit(list(full_subject.writers)).cast("array<long>")
    batch_no = F.greatest(
        F.array_position(schema_ids, extract_schema_id(F.col("record_value"))), F.lit(1)
    )
    replay = Replay(tables.read("txn_topic"), batch_no, f"{job_dir}/replay")
    source = replay.stream, open_live_subject(spark, registry.root, TRANSACTIONS_TOPIC)
    archive_path = f"{job_dir}/archive"
    store = TableStore(spark, f"{job_dir}/store")
    make_subrun = replay.run.part
    replay.feed(
        start_archive(
            *source,
            archive_path,
            make_subrun("archive"),
            FileLayout("day"),
            f"{job_dir}/quarantine",
        ),
        start_counts(*source, store, make_subrun("live")),
        announce=register_versions,
    )

    counts = store.read().select(
        F.col("store_key").cast("int").alias(USER),
        F.col("store_value").cast("long").alias("live_count"),
    )
    return lookup_stored(
        read_partitioned(spark, archive_path, full_subject.latest.spark_schema),
        counts,
        [USER],
    )


def user_erasure(
    spark: SparkSession, data_dir: str, keys: str = "", root: str = ""
) -> DataFrame:
    """Erase users from the archive, history and store, and report each user's remaining data.

    ``keys`` is the path to a Parquet table of user keys to erase. Defaults to the keys whose
    latest record on the live topic is a tombstone.
    """
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, root, "user_erasure")
    inputs = [
        tables.read(name) for name in ("txn_archive", "history_files", "kv_snapshot")
    ]
    tombstones = get_latest_entries(tables.read("live_topic")).filter(
        F.isnull("store_value")
    )
    keys_to_erase = spark.read.parquet(keys) if keys else tombstones.select("store_key")
    store = TableStore(spark, f"{job_dir}/store")
    layout = FileLayout("day")
    store.load(inputs[2])

    # This run owns the staged pre-erasure files, so it is responsible for deleting them.
    staging_dir = new_scratch_path(spark, "before-erasure")
    with_bucket = inputs[0].withColumn("bucket", bucket_of(F.col("source_file")))
    full_archive = read_archive_with_merged_schema(
        spark, write_partitioned(with_bucket, staging_dir, "archive", layout)
    )
    full_history = History(spark, f"{staging_dir}/history", layout)
    full_history.take_in(inputs[1])
    archive_path, history = erase_users(
        keys_to_erase, full_archive, full_history, store, job_dir
    )
    fs.delete_path(spark, staging_dir)

    before = _summarise_user_data(*inputs).select(
        USER_KEY, F.col("rows").alias("rows_before")
    )
    after = _summarise_user_data(
        read_archive(spark, archive_path), history.read(), store.read()
    )
    return before.join(after, USER_KEY, "left").select(
        USER_KEY,
        (F.col("rows_before") - F.zeroifnull("rows")).alias("removed_rows"),
        F.zeroifnull("archived_rows").alias("archived_rows"),
        F.zeroifnull("history_rows").alias("history_rows"),
        "store_value",
    )


def _summarise_user_data(
    archive: DataFrame, history: DataFrame, store: DataFrame
) -> DataFrame:
    """Return the total, archive and history row counts and the store value for each user key."""
    user_key = F.col(USER).cast("string").alias(USER_KEY)
    dataset = F.col("place")
    offline_rows = archive.select(user_key, F.lit("archive").alias("place"))
    offline_rows = offline_rows.union(history.select(user_key, F.lit("history")))
    all_rows = offline_rows.unionByName(
        store.toDF(USER_KEY, "store_value"), allowMissingColumns=True
    )
    return all_rows.groupBy(USER_KEY).agg(
        F.count("*").alias("rows"),
        F.count_if(dataset == "archive").alias("archived_rows"),
        F.count_if(dataset == "history").alias("history_rows"),
        F.max("store_value").alias("store_value"),
    )
