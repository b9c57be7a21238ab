"""End-to-end tests that chain CLI commands as a user would."""

import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, run_sql
from tests.making import (
    T0,
    TRANSACTIONS_SUBJECT,
    encode_length_prefixed,
    collect_sorted_rows,
    encode_transaction,
)
from txfeatures.audits.counts import summarize_stored_counts
from txfeatures.cli import batch, main, streams
from txfeatures.functions.clock import DAY
from txfeatures.plans import (
    archive_sql,
    backfill_sql,
    history_sql,
    live_sql,
    reports_sql,
)
from txfeatures.plans.catalog import PLANS
from txfeatures.plans.settings import SEED_CUTOFF_MILLIS
from txfeatures.schemas import COUNT, HISTORY_SCHEMA, USER
from txfeatures.sinks.history import History
from txfeatures.sinks.store import TableStore
from txfeatures.sources.archive import read_archive
from txfeatures.sources.topics import FolderTopic
from txfeatures.streaming.files import start_archive, start_quarantine
from txfeatures.streaming.runner import await_termination

REPO_ROOT = Path(__file__).parents[1]


@pytest.fixture
def data(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def call(spark, data, out):
    """Return a CLI runner that expands ``@name`` to an input table and ``+name`` to a temp path."""

    def expand_path(arg: str) -> str:
        return {"@": f"{data}/{arg[1:]}.parquet", "+": f"{out}/{arg[1:]}"}.get(
            arg[0], arg
        )

    return lambda *parts: main([expand_path(arg) for arg in " ".join(parts).split()])


def test_submissions_reach_archive_live_store_and_history(spark, call, data, out):
    source_args = "--topic +topic --registry @schema_versions"
    once_args = "--once --checkpoint"
    call(
        "publish --submissions @txn_submissions --rejected +rejected",
        source_args,
        once_args,
        "+c1",
    )
    call(
        "archive --archive +archive --quarantine +bad --depth day",
        source_args,
        once_args,
        "+c2",
    )
    call("live --changelog +live", source_args, once_args, "+c3")
    call("live-store --changelog +live --store +store", once_args, "+c4")
    call("history --history-topic +facts --late +late", source_args, once_args, "+c5")
    call(
        "history-files --history-topic +facts --registry @schema_versions",
        "--history +history --quarantine +bad-facts",
        once_args,
        "+c6",
    )
    history = History(spark, f"{out}/history")
    store = TableStore(spark, f"{out}/store")
    streamed_rows = collect_sorted_rows(history.streamed())
    summary_df = summarize_stored_counts(
        read_archive(spark, f"{out}/archive"), store.read(), history.read()
    )
    assert_matches_sql(summary_df, history_sql.SUBMISSIONS_TO_STORES, data)

    call("backfill --archive +archive --history +history")
    call("merge --archive +archive --history +history")
    assert collect_sorted_rows(history.read()) == [
        (*row, "backfill") for row in streamed_rows
    ]


def test_history_view_has_one_row_per_transaction_across_writers(
    spark, feed, call, out
):
    registry_args = "--registry @schema_versions"
    store_args = "--archive +archive --history +history"

    def stream_events(*timestamps):
        feed.send_times(*((1, T0 + ts) for ts in timestamps))
        source_args = f"--topic {feed.path} {registry_args} --once --checkpoint"
        call("archive --archive +archive --quarantine +bad", source_args, "+c1")
        call("history --history-topic +facts", source_args, "+c2")
        write_history_files()

    def write_history_files():
        command = "history-files --history-topic +facts --history +history --quarantine +bad-facts"
        call(command, registry_args, "--once --checkpoint +c3")

    def query_counts():
        call("sql SELECT(1)", store_args)
        return [
            (ts - T0, count, writer)
            for _, ts, count, writer in collect_sorted_rows(spark.table("history"))
        ]

    stream_events(20)
    stream_events(10)
    call("merge", store_args)
    stream_events(DAY)
    assert query_counts() == [
        (10, 1, "backfill"),
        (20, 2, "backfill"),
        (DAY, 2, "stream"),
    ]
    call("backfill-days --first 2025-01-02 --last 2025-01-02", store_args)
    assert query_counts()[2:] == [(DAY, 3, "backfill")]
    call("replay --history-topic +facts --checkpoint +c4", registry_args, store_args)
    write_history_files()
    call("fold --history +history")
    assert query_counts() == [(10, 1, "replay"), (20, 2, "replay"), (DAY, 3, "replay")]


def test_consumers_and_cycle_share_checkpoints(spark, call, data, out):
    shared_args = (
        "--topic @txn_topic --registry @schema_versions --archive +archive --history +history",
        "--quarantine +bad --depth day --checkpoint +checkpoint",
    )
    call("consumers --store +store --once", *shared_args)
    call("cycle", *shared_args)
    live_counts_df = TableStore(spark, f"{out}/store").read().toDF(USER, COUNT)
    assert_matches_sql(live_counts_df, live_sql.LIVE_FEATURE_JOB, data)
    history = History(spark, f"{out}/history")
    assert collect_sorted_rows(
        history.backfilled(), *HISTORY_SCHEMA.names
    ) == collect_sorted_rows(history.streamed())


def test_live_count_can_be_seeded(spark, call, data, out):
    call(
        "live --topic @txn_topic --registry @schema_versions --store +store --once",
        f"--checkpoint +checkpoint --seed @txn_archive {SEED_CUTOFF_MILLIS}",
    )
    live_counts_df = TableStore(spark, f"{out}/store").read().toDF(USER, COUNT)
    assert_matches_sql(live_counts_df, live_sql.SEEDED_LIVE_COUNT, data)


def test_take_over_resumes_from_consumer_group_offsets(spark, call, out):
    source_args = "--topic @txn_topic --registry @schema_versions --once"
    call("distinct --output +all --checkpoint +c1", source_args)
    call(
        "distinct --output +rest --checkpoint +c2 --take-over features @consumer_offsets",
        source_args,
    )
    assert (
        0
        < spark.read.parquet(f"{out}/rest").count()
        < spark.read.parquet(f"{out}/all").count()
    )


def test_maintenance_and_backfill_commands_can_be_chained(spark, call, data, out):
    archive_args = "--archive +new/compacted"
    call("compact --archive @txn_archive --output +new")
    call("audit-duplicates --tables +tables --output +pairs", archive_args)
    assert_matches_sql(
        spark.read.parquet(f"{out}/pairs"), archive_sql.DUPLICATE_AUDIT, data
    )
    call("backfill --history +history --depth day", archive_args)
    backfilled_df = History(spark, f"{out}/history").backfilled()
    assert_matches_sql(backfilled_df, backfill_sql.BACKFILL_HISTORY, data)
    call(
        "backfill-days --history +history --first 2024-12-28 --last 2024-12-29",
        archive_args,
    )
    call(
        "backfill-new-day --history +history --day 2024-12-31 --output +changed",
        archive_args,
    )
    changed_df = spark.read.parquet(f"{out}/changed")
    assert_matches_sql(changed_df, backfill_sql.INCREMENTAL_BACKFILL, data)
    call("dedupe --output +tidy", archive_args)
    call(
        "replay --archive +tidy/clean --history-topic +facts --registry @schema_versions",
        "--history +history --checkpoint +checkpoint",
    )
    published_count = FolderTopic(spark, f"{out}/facts", "facts").read().count()
    assert (
        published_count
        == read_archive(spark, f"{out}/tidy/clean").count()
        < backfilled_df.count()
    )


def test_original_and_restored_archives_are_queried_as_one_table(
    spark, call, data, out
):
    for first_day, last_day in (
        ("2024-12-01", "2024-12-31"),
        ("2025-01-01", "2025-01-31"),
    ):
        call(
            "repair --topic @txn_topic --registry @schema_versions --archive @txn_archive",
            f"--output +r --first {first_day}/00/00 --last {last_day}/23/59",
        )
    paths = [f"{data}/txn_archive.parquet", f"{out}/r/restored"]
    call("backfill --history +history --depth day --archive", *paths)
    statement = (
        "SELECT (SELECT count(*) FROM transactions) AS a, count(*) AS h FROM history"
    )
    main(
        [
            "sql",
            statement,
            "--archive",
            *paths,
            f"--history={out}/history",
            f"--output={out}/n",
        ]
    )
    missing_count = run_sql(archive_sql.ARCHIVE_REPAIR, data).num_rows
    expected_count = read_archive(spark, paths[0]).count() + missing_count
    assert collect_sorted_rows(spark.read.parquet(f"{out}/n")) == [
        (expected_count, expected_count)
    ]


def test_repair_restores_records_quarantined_for_unknown_schema(
    spark, feed, run, call, out
):
    feed.send(
        encode_transaction(1, 1),
        encode_transaction(2, 2, schema_id=3) + encode_length_prefixed("web"),
    )
    stale_subject = replace(
        TRANSACTIONS_SUBJECT, versions=TRANSACTIONS_SUBJECT.versions[:1]
    )
    await_termination(
        start_archive(feed.stream, stale_subject, f"{out}/archive", run.part("files")),
        start_quarantine(
            feed.stream, stale_subject, f"{out}/bad", run.part("quarantine")
        ),
    )
    call(
        "repair --topic +bad --registry @schema_versions --archive +archive --output +r",
        "--first 2025-01-01/00/00 --last 2025-01-01/23/59",
    )
    assert collect_sorted_rows(
        read_archive(spark, f"{out}/archive", f"{out}/r/restored"), USER
    ) == [(1,), (2,)]


def test_merge_imports_history_files_from_previous_consumer(spark, call, data, out):
    call("merge --archive @txn_archive --history +history --stored @history_files")
    merged_df = History(spark, f"{out}/history").read()
    assert_matches_sql(merged_df, backfill_sql.HISTORY_MERGE, data)


def test_archive_partitions_use_configured_time_zone(feed, call, out):
    feed.send_times((1, 1))
    call(
        f"archive --topic {feed.path} --registry @schema_versions --archive +archive",
        "--quarantine +bad --checkpoint +checkpoint --once --zone America/St_Johns",
    )
    assert Path(out, "archive/dt=2024-12-31/hh=20/mm=30").is_dir()


def test_rejects_output_path_overlapping_archive(call, capsys):
    with pytest.raises(SystemExit):
        call("compact --archive +root/compacted --output +root")
    assert "overlaps the archive" in capsys.readouterr().err


def test_plan_parses_and_validates_command_line_settings(
    spark, call, data, out, capsys
):
    call(f"plan top_users_daily top=3 --data {data} --output +top")
    top_three_sql = f"FROM ({reports_sql.TOP_USERS_DAILY}) WHERE rank_no <= 3"
    assert_matches_sql(spark.read.parquet(f"{out}/top"), top_three_sql, data)
    with pytest.raises(SystemExit):
        call(f"plan top_users_daily best=3 --data {data}")
    assert "top_users_daily takes: top" in capsys.readouterr().err


def test_docs_list_every_command_and_plan():
    readme, guide = (
        Path(REPO_ROOT, name).read_text() for name in ("README.md", "docs/plans.md")
    )
    command_names = (command.name for command in (*streams.COMMANDS, *batch.COMMANDS))
    assert [name for name in command_names if f"`{name}`" not in readme] == []
    assert [name for name in PLANS if f"`{name}`" not in guide] == []


def test_package_runs_as_main_module():
    command = [sys.executable, "-m", "txfeatures", "plan", "--help"]
    help_text = subprocess.check_output(command, cwd=REPO_ROOT, text=True, timeout=120)
    assert all(name in help_text for name in PLANS)
