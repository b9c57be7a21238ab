import zlib
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.making import dying_at_move, make_df, collect_sorted_rows
from txfeatures.schemas import RECORD_SCHEMA, STORE_ENTRY_SCHEMA, USER_COUNT_SCHEMA
from txfeatures.sinks import keyed
from txfeatures.sinks.commits import CommitLog
from txfeatures.sinks.folders import (
    PARTITION_GRANULARITIES,
    WRITERS_PER_PARTITION,
    FileLayout,
    write_partitioned,
)
from txfeatures.sinks.store import RedisStore, TableStore
from txfeatures.sinks.tables import save_catalog_table
from txfeatures.sources.topics import (
    KAFKA_COLUMNS,
    FolderTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from txfeatures.streaming.runner import start_batch_sink, await_termination
from txfeatures.workspace import (
    Scratch,
    IterationMaterializer,
    materialize,
    get_shared_folder,
)


def test_commit_log_is_idempotent_per_label_and_recovers_from_incomplete_write(
    spark, out
):
    commit_log = CommitLog(spark, out, USER_COUNT_SCHEMA)
    assert collect_sorted_rows(commit_log.read()) == []
    commit_log.append(make_df(spark, [(1, 1)], USER_COUNT_SCHEMA), "first")
    commit_log.append(make_df(spark, [(9, 9)], USER_COUNT_SCHEMA), "first")
    with dying_at_move():
        commit_log.append(make_df(spark, [(8, 8)], USER_COUNT_SCHEMA), "second")
    assert collect_sorted_rows(commit_log.read()) == [(1, 1)]
    commit_log.append(make_df(spark, [(2, 2)], USER_COUNT_SCHEMA), "second")
    assert collect_sorted_rows(commit_log.read()) == [(1, 1), (2, 2)]


@pytest.mark.parametrize("depth", PARTITION_GRANULARITIES)
def test_write_partitioned_limits_files_per_partition(spark, out, depth):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(0, 6400, 1, 64).withColumn("bucket", F.lit("2024-12-20/10/10"))
    path = write_partitioned(df, out, "numbers", FileLayout(depth))
    num_writers = WRITERS_PER_PARTITION[depth]
    assert num_writers / 2 <= len(list(Path(path).rglob("*.parquet"))) <= num_writers
    assert spark.read.parquet(path).count() == 6400


def test_keyed_table_matches_reference_dict_across_full_snapshots(
    spark, out, monkeypatch
):
    monkeypatch.setattr(keyed, "FULL_COPY_EVERY", 3)
    keyed.KeyedTable(spark, out, USER_COUNT_SCHEMA, ["user_id"]).load(
        make_df(spark, [(99, 0)], USER_COUNT_SCHEMA)
    )
    table = keyed.KeyedTable(spark, out, USER_COUNT_SCHEMA, ["user_id"])
    expected = {99: 0}
    for step in range(1, 11):
        previous_rows = sorted(expected.items())
        upserted_key = step % 4
        deleted_key = (step + 2) % 4
        changes_df = make_df(
            spark, [(upserted_key, step), (deleted_key, None)], USER_COUNT_SCHEMA
        )
        table.upsert(
            changes_df,
            f"step{step}",
            deleted=F.col("total_transactions_count").isNull(),
        )
        expected[upserted_key] = step
        expected.pop(deleted_key, None)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert collect_sorted_rows(table.read(before=f"step{step}")) == previous_rows

    # Superseded commit directories are deleted, except the one created by another writer.
    labels = [path.name.partition("_")[2] for path in sorted(Path(out).iterdir())]
    assert labels == ["initial", *(f"step{step}" for step in range(6, 11))]


def test_selective_key_lookup_prunes_keyed_table_scan(spark, out):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    table = keyed.KeyedTable(session, out, USER_COUNT_SCHEMA, ["user_id"])
    users_df = session.range(0, 1_000_000, 1, 1).selectExpr(
        "int(id * 7919 % 1000000)", "id"
    )
    table.load(users_df.toDF(*USER_COUNT_SCHEMA.names))
    matched_df = table.read(
        among=session.range(500_000, 500_030).selectExpr("int(id) AS user_id")
    )
    assert len(matched_df.collect()) == 30
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 30 <= scan.metrics().apply("numOutputRows").value() <= 50_000


@pytest.fixture(params=["table", "redis"])
def store(request, spark, out):
    if request.param == "table":
        return TableStore(spark, out)
    Path(out).mkdir()

    class FakeRedisClient:
        """Fake Redis client backed by one file per key."""

        def __enter__(self):
            return self

        def __exit__(self, *exc_info):
            return None

        def mset(self, entries):
            for key, value in entries.items():
                Path(out, key).write_text(value)

        def mget(self, keys):
            return [
                Path(out, key).read_text() if Path(out, key).exists() else None
                for key in keys
            ]

        def delete(self, *keys):
            for key in keys:
                Path(out, key).unlink(missing_ok=True)

    return RedisStore(FakeRedisClient, prefix="count:")


def test_store_sets_deletes_and_looks_up_exact_keys(spark, store):
    store.apply(
        make_df(
            spark, [("7", "1"), ("07", "x"), ("", ""), ("8", "2")], STORE_ENTRY_SCHEMA
        ),
        "a",
    )
    for _ in range(2):
        store.apply(
            make_df(spark, [("7", "5"), ("8", None), ("9", None)], STORE_ENTRY_SCHEMA),
            "b",
        )
    keys_df = spark.createDataFrame(
        [("7",), ("7",), ("07",), ("",), ("8",)], "store_key string"
    )
    expected = [("", ""), ("07", "x"), ("7", "5"), ("7", "5"), ("8", None)]
    assert collect_sorted_rows(store.look_up(keys_df)) == expected


def test_snapshot_load_does_not_overwrite_populated_store(spark, out):
    store = TableStore(spark, out)
    store.apply(make_df(spark, [("7", "5")], STORE_ENTRY_SCHEMA), "a")
    store.load(make_df(spark, [("7", "1")], STORE_ENTRY_SCHEMA))
    assert collect_sorted_rows(store.read()) == [("7", "5")]


def test_folder_topic_offsets_are_unique_and_increase_across_batches(spark, out):
    topic = FolderTopic(spark, out, "made")
    for label in ("a", "b", "b"):
        columns = [
            "binary(string(id % 20)) AS record_key",
            f"binary('{label}') AS record_value",
        ]
        topic.append(spark.range(100).selectExpr(*columns), label)
    records = topic.read().orderBy("record_offset").collect()
    assert [record.record_value for record in records] == [b"a"] * 100 + [b"b"] * 100
    assert len({record.record_offset for record in records}) == 200
    assert len({(record.record_key, record.partition_id) for record in records}) == 20
    assert {record.partition_id for record in records} == {0, 1, 2, 3}


def test_records_are_consumed_exactly_once_across_failed_append_and_retry(
    spark, run, out
):
    records_df = spark.sql(
        "SELECT binary('k') AS record_key, binary('v') AS record_value"
    )
    consumed_rows = []

    def consume():
        stream_df = FolderTopic(spark, out, "made").stream()
        await_termination(
            start_batch_sink(
                stream_df,
                lambda batch_df, label: consumed_rows.extend(batch_df.collect()),
                run,
            )
        )
        return len(consumed_rows)

    with dying_at_move():
        FolderTopic(spark, out, "made").append(records_df, "only")
    assert consume() == 0
    FolderTopic(spark, out, "made").append(records_df, "only")
    assert consume() == 1


def test_max_files_splits_folder_topic_backlog_into_micro_batches(spark, feed, run):
    for user_id in range(3):
        feed.send_times((user_id, 1))
    backlog_df = open_topic(spark, f"{feed.path}?max_files=2", "made").stream()
    batch_sizes = []
    await_termination(
        start_batch_sink(
            backlog_df,
            lambda batch_df, label: batch_sizes.append(batch_df.count()),
            run,
        )
    )
    assert batch_sizes == [2, 1]


def test_kafka_url_is_parsed_into_connector_options(spark):
    # The broker hostname is fake; no connection is made.
    topic = open_topic(
        spark, "kafka://broker.invalid:9092?maxOffsetsPerTrigger=5", "made"
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "maxOffsetsPerTrigger": "5",
    }
    assert topic.read_options == {
        "subscribe": "made",
        "startingOffsets": "earliest",
        **common_options,
    }
    assert topic.write_options == {
        "topic": "made",
        "kafka.enable.idempotence": "true",
        **common_options,
    }


def test_kafka_seek_sets_starting_offset_for_every_partition(spark):
    # The broker hostname is fake; no connection is made.
    topic = open_topic(spark, "kafka://broker.invalid:9092?partitions=3", "made")
    starting_offsets = topic.seeking({0: 17, 2: 5, 9: 1})["startingOffsets"]
    assert starting_offsets == '{"made": {"0": 17, "1": -2, "2": 5}}'
    with pytest.raises(ValueError, match="number of partitions"):
        open_topic(spark, "kafka://broker.invalid:9092", "made").seeking({0: 17})


def test_to_kafka_partitions_records_by_key_crc32(spark):
    # The broker hostname is fake; no connection is made.
    topic = open_topic(spark, "kafka://broker.invalid:9092?partitions=4", "made")
    assert "partitions" not in topic.write_options
    keys = [b"%02d" % user_id for user_id in range(20)]
    records_df = make_df(
        spark, [(key, b"v", "t", 1, 2, 3) for key in keys], RECORD_SCHEMA
    )
    partition_assignments = collect_sorted_rows(
        to_kafka(records_df, topic.partitions), "key", "partition"
    )
    assert partition_assignments == [(key, zlib.crc32(key) % 4) for key in keys]


def test_kafka_columns_are_renamed_on_read_and_write(spark):
    records_df = make_df(spark, [(b"k", b"v", "t", 1, 2, 3)], RECORD_SCHEMA)
    kafka_df = records_df.toDF(*KAFKA_COLUMNS).withColumn("timestampType", F.lit(0))
    assert from_kafka(kafka_df).first().asDict() == records_df.first().asDict()
    assert to_kafka(records_df).first().asDict() == {"key": b"k", "value": b"v"}


def test_replacing_catalog_table_does_not_affect_existing_readers(spark, out):
    previous_df = save_catalog_table(spark.range(2), out, "made_numbers")
    save_catalog_table(spark.range(5), out, "made_numbers")
    assert (previous_df.count(), spark.table("made_numbers").count()) == (2, 5)
    assert save_catalog_table(spark.range(7), out, "made_numbers").count() == 7
    assert spark.read.option("recursiveFileLookup", True).parquet(out).count() == 5 + 7


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark, "passing") as scratch:
        assert scratch.store(spark.range(3)).count() == 3
    assert list(Path(get_shared_folder(spark)).glob("passing-*")) == []


def test_iteration_materializer_retains_only_latest_result(spark):
    materializer = IterationMaterializer(spark, "doubling")
    df = spark.range(1, 2)
    for _ in range(3):
        df = materializer.store(df.selectExpr("id * 2 AS id"))
    assert collect_sorted_rows(df) == [(8,)]
    assert len(list(Path(get_shared_folder(spark)).glob("doubling-*/*"))) == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
