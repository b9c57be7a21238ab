from tests.making import (
    TRANSACTIONS_SUBJECT,
    make_archive_df,
    encode_length_prefixed,
    make_df,
    collect_sorted_rows,
    encode_transaction,
)
from txfeatures.cli import main
from txfeatures.jobs.backfill import merge_backfill
from txfeatures.schemas import (
    HISTORY_SCHEMA,
    STORE_ENTRY_SCHEMA,
    USER,
    USER_COUNT_SCHEMA,
)
from txfeatures.sinks.history import History
from txfeatures.sinks.store import TableStore
from txfeatures.sources.archive import read_archive_with_merged_schema
from txfeatures.sources.tables import read_parquet_recursive
from txfeatures.streaming.files import start_archive
from txfeatures.streaming.runner import await_termination


def test_erase_removes_user_from_all_outputs_and_preserves_other_users(
    spark, feed, run, out
):
    feed.send(
        encode_transaction(7, 1),
        *[encode_transaction(8, 1, schema_id=3) + encode_length_prefixed("web")] * 2,
    )
    await_termination(
        start_archive(feed.stream, TRANSACTIONS_SUBJECT, f"{out}/archive", run)
    )
    history = History(spark, f"{out}/history")
    store = TableStore(spark, f"{out}/store")
    history.append(make_df(spark, [(7, 2, 9), (8, 2, 9)], HISTORY_SCHEMA), "streamed")
    merge_backfill(make_archive_df(spark, [(7, 1), (8, 1)]), history)
    store.load(
        make_df(spark, [("7", "1"), ("07", "1"), ("8", "2")], STORE_ENTRY_SCHEMA)
    )
    spark.createDataFrame(["7", "7", "08", None], "string").write.parquet(f"{out}/keys")

    flags = ("keys", "archive", "history", "store", "output")
    retained_df = read_archive_with_merged_schema(spark, f"{out}/archive").filter(
        "channel = 'web'"
    )
    for _ in range(2):
        main(["erase", *(f"--{flag}={out}/{flag}" for flag in flags)])
        assert set(
            collect_sorted_rows(
                read_parquet_recursive(spark, f"{out}/output", USER_COUNT_SCHEMA), USER
            )
        ) == {(8,)}
        assert collect_sorted_rows(
            read_archive_with_merged_schema(spark, f"{out}/output/archive")
        ) == collect_sorted_rows(retained_df)
        history_rows = collect_sorted_rows(
            History(spark, f"{out}/output/history").read()
        )
        assert history_rows == [(8, 1, 1, "backfill"), (8, 2, 9, "stream")]
        assert collect_sorted_rows(TableStore(spark, f"{out}/store").read()) == [
            ("07", "1"),
            ("8", "2"),
        ]
