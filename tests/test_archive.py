import math
import os
import re
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.making import (
    FACTS_SUBJECT,
    T0,
    TRANSACTIONS_SUBJECT,
    make_archive_df,
    make_arrow_table,
    encode_length_prefixed,
    dying_at_move,
    encode_fact,
    delete_last_commit,
    collect_sorted_rows,
    encode_transaction,
    encode_varint,
)
from txfeatures.audits.archive import check_completeness, preview_archive
from txfeatures.functions.buckets import bucket_of
from txfeatures.functions.clock import DAY, MINUTE
from txfeatures.jobs.upkeep import (
    compact,
    repartition_by_local_time,
    restore_missing,
    write_clean_archive,
)
from txfeatures.schemas import (
    ARCHIVE,
    TIMESTAMP_MILLIS,
    RECORD_SCHEMA,
    TRANSACTION_SCHEMA,
    USER,
)
from txfeatures.sinks.folders import (
    PARTITION_GRANULARITIES,
    FileLayout,
    append_batch,
    read_partitioned,
)
from txfeatures.sources.archive import read_archive, scan_buckets
from txfeatures.sources.tables import read_parquet
from txfeatures.streaming.dedupe import start_dedupe
from txfeatures.streaming.files import PROVENANCE, read_quarantine, start_archive
from txfeatures.streaming.runner import Run, await_termination


def list_data_files(root: str) -> list[Path]:
    return sorted(Path(root).rglob("*.parquet"))


def test_archive_writes_exactly_once_across_restarts(spark, feed, run, out):
    archive_path = f"{out}/archive"
    quarantine_path = f"{out}/bad"
    for user_id, millis in ((1, T0), (2, T0 + MINUTE)):
        # The last value is deliberately malformed.
        feed.send(
            encode_transaction(user_id, 0),
            encode_transaction(user_id, 0),
            b"junk%d" % user_id,
            at=millis,
        )
        await_termination(
            start_archive(
                feed.stream,
                TRANSACTIONS_SUBJECT,
                archive_path,
                run,
                quarantine=quarantine_path,
            )
        )
        delete_last_commit(run.checkpoint)

    archived_rows = collect_sorted_rows(
        read_partitioned(spark, f"{out}/archive", TRANSACTION_SCHEMA), USER, "bucket"
    )
    assert (
        archived_rows == [(1, "2025-01-01/05/30")] * 2 + [(2, "2025-01-01/05/31")] * 2
    )
    quarantined_rows = collect_sorted_rows(
        read_quarantine(spark, f"{out}/bad"), "record_value"
    )
    assert quarantined_rows == [(b"junk1",), (b"junk2",)]
    first_file = pq.ParquetFile(
        list_data_files(f"{out}/archive/dt=2025-01-01/hh=05/mm=30")[0]
    )
    assert first_file.schema_arrow.names == [
        *TRANSACTION_SCHEMA.names,
        "channel",
        "memo",
        *PROVENANCE.names,
    ]
    assert first_file.metadata.row_group(0).column(0).compression == "SNAPPY"


def test_archive_preserves_all_fields_of_each_schema_version(spark, feed, run, out):
    feed.send(
        encode_transaction(1, 0),
        encode_transaction(2, 0, schema_id=3) + encode_length_prefixed(""),
        encode_transaction(3, 0, schema_id=4)
        + encode_length_prefixed("web")
        + encode_varint(1)
        + encode_length_prefixed("rent"),
    )
    await_termination(start_archive(feed.stream, TRANSACTIONS_SUBJECT, out, run))
    archived_rows = collect_sorted_rows(
        spark.read.parquet(out), USER, "channel", "memo"
    )
    assert archived_rows == [(1, None, None), (2, "", None), (3, "web", "rent")]


def test_append_batch_recovers_idempotently_from_partial_commit(spark, out):
    layout = FileLayout("day")
    bucket = F.format_string("2024-12-1%d/00/00", "id")
    batch_df = layout.arrange(spark.range(3).withColumn("bucket", bucket))
    with dying_at_move(survived=1):
        append_batch(batch_df, out, "made.0", layout)
    assert spark.read.parquet(out).count() == 1
    for _ in range(2):
        append_batch(batch_df, out, "made.0", layout)
        assert collect_sorted_rows(spark.read.parquet(out), "id") == [(0,), (1,), (2,)]


@pytest.mark.parametrize(
    "subject, value",
    [
        (TRANSACTIONS_SUBJECT, encode_transaction(1, 1)),
        (FACTS_SUBJECT, encode_fact(1, 1, 1)),
    ],
    ids=["archive", "history"],
)
def test_files_are_split_by_topic_partition_and_max_records(
    feed, run, out, subject, value
):
    for partition, record_count in ((0, 45), (1, 5), (9, 21)):
        feed.send(*[value] * record_count, partition=partition)
    await_termination(
        start_archive(feed.stream, subject, out, run, FileLayout(max_records=20))
    )
    offsets_per_file = (
        pq.ParquetFile(path).read()["record_offset"].to_pylist()
        for path in list_data_files(out)
    )
    bounds = [0, 20, 40, 45, 50, 70, 71]
    assert sorted(offsets_per_file) == [
        list(range(*span)) for span in zip(bounds, bounds[1:])
    ]


def test_single_record_is_readable_after_next_trigger(spark, feed, run, out):
    periodic_run = Run(run.checkpoint, every="1 second")
    layout = FileLayout(max_records=20)
    query = start_archive(feed.stream, TRANSACTIONS_SUBJECT, out, periodic_run, layout)
    try:
        for partition in (0, 1):
            feed.send(encode_transaction(1, 1), partition=partition)
            deadline = time.monotonic() + 60
            while read_archive(spark, out).count() <= partition:
                assert time.monotonic() < deadline
        assert query.isActive
    finally:
        query.stop()


def test_deduplicates_across_batches_schema_versions_and_restarts(
    spark, feed, run, out
):
    initial_values = [
        encode_transaction(1, T0, math.nan),
        encode_transaction(1, T0, 0.0),
        encode_transaction(1, T0, 0.0),
    ]
    duplicate_values = [
        encode_transaction(1, T0, -math.nan),
        encode_transaction(1, T0, -0.0, schema_id=3) + b"\0",
    ]
    new_values = [encode_transaction(1, T0, 0.0, "eur"), encode_transaction(1, 0)]
    for values, millis in (
        (initial_values, T0),
        (duplicate_values + new_values, T0 - 9 * DAY),
        (new_values, T0 + 9 * DAY),
    ):
        feed.send(*values, at=millis)
        await_termination(start_dedupe(feed.stream, TRANSACTIONS_SUBJECT, out, run))
        delete_last_commit(run.checkpoint)
    deduped_df = spark.read.parquet(out).withColumn(
        "amount", F.col("amount").cast("string")
    )
    assert [row[1:4] for row in collect_sorted_rows(deduped_df)] == [
        (0, "1.0", "EUR"),
        (T0, "0.0", "EUR"),
        (T0, "0.0", "eur"),
        (T0, "NaN", "EUR"),
    ]


def test_deduplication_state_does_not_expire(spark, feed, run, out):
    for step, user_id in enumerate((1, 2, 3, 1)):
        feed.send(encode_transaction(user_id, T0))
        await_termination(start_dedupe(feed.stream, TRANSACTIONS_SUBJECT, out, run))
        if step == 1:
            # Edit the offset log so this batch is replayed as if it had started in the year 2100.
            delete_last_commit(run.checkpoint)
            offset_file = max(Path(run.checkpoint, "offsets").glob("[0-9]*"))
            timestamp_pattern = r'(?<="batchTimestampMs":)[0-9]+'
            offset_file.write_text(
                re.sub(timestamp_pattern, "4102444800000", offset_file.read_text())
            )
            offset_file.with_name(f".{offset_file.name}.crc").unlink()
    assert collect_sorted_rows(spark.read.parquet(out), USER) == [(1,), (2,), (3,)]


def test_archives_source_files_regardless_of_age(spark, feed, run, out):
    for file_number, age_days in ((1, 0), (2, 8), (3, 9000)):
        feed.send(encode_transaction(file_number, 0))
        os.utime(
            f"{feed.path}/{file_number}.parquet", (time.time() - age_days * 86_400,) * 2
        )
        await_termination(start_archive(feed.stream, TRANSACTIONS_SUBJECT, out, run))
    assert collect_sorted_rows(read_archive(spark, out), USER) == [(1,), (2,), (3,)]


@pytest.mark.parametrize("depth", PARTITION_GRANULARITIES)
def test_archive_preserves_minute_bucket_at_any_partition_granularity(
    spark, feed, run, out, depth
):
    for user_id in (1, 2, 3):
        feed.send(
            encode_transaction(user_id, 0),
            at=T0 + (DAY if user_id == 3 else user_id * MINUTE),
        )
    await_termination(
        start_archive(feed.stream, TRANSACTIONS_SUBJECT, out, run, FileLayout(depth))
    )
    buckets_df = read_archive(spark, out).select(
        USER, bucket_of(F.col("source_file")).alias("bucket")
    )
    expected = [
        (1, "2025-01-01/05/31"),
        (2, "2025-01-01/05/32"),
        (3, "2025-01-02/05/30"),
    ]
    assert collect_sorted_rows(buckets_df) == expected

    # Corrupt the other day's file to verify partition pruning: reading it would fail the scan.
    list_data_files(f"{out}/dt=2025-01-02")[0].write_text("not parquet")
    scanned_df = scan_buckets(spark, out, "2025-01-01/05/32", "2025-01-01/23/59")
    assert collect_sorted_rows(scanned_df, USER, "bucket") == expected[1:2]


def test_scan_prunes_other_days_in_non_hive_layout(spark, out):
    buckets = [
        "2024-12-24/09/59",
        "2024-12-24/10/10",
        "2024-12-25/01/05",
        "2024-12-26/00/00",
    ]
    for user_id, bucket in enumerate(buckets):
        Path(out, bucket).mkdir(parents=True)
        arrow_table = make_arrow_table(
            [(user_id, 0, 1.0, "EUR", 30)], TRANSACTION_SCHEMA
        )
        pq.write_table(arrow_table, Path(out, bucket, "made+0+1.parquet"))
    assert read_archive(spark, out).count() == 4

    # Corrupt this day's file to verify partition pruning: reading it would fail the scan.
    Path(out, buckets[3], "made+0+1.parquet").write_text("not parquet")
    scanned_df = scan_buckets(spark, out, "2024-12-24/10/00", "2024-12-25/01/05")
    assert collect_sorted_rows(scanned_df, USER, "bucket", "source_file") == [
        (user_id, buckets[user_id], f"file:{out}/{buckets[user_id]}/made+0+1.parquet")
        for user_id in (1, 2)
    ]
    assert scan_buckets(spark, out, "2020-01-01/00/00", "2020-01-02/00/00").isEmpty()


def test_compaction_preserves_rows_splits_large_partitions_and_can_be_rerun(spark, out):
    compact(make_archive_df(spark, [(1, 1, "2020-01-01/00/00")]), out)
    large_partition_rows = [
        (7, i % 50, f"2024-12-20/10/{i % 60:02d}") for i in range(1000)
    ]
    archive_df = make_archive_df(
        spark,
        [*large_partition_rows, (1, 1, "2024-12-21/00/00"), (1, 1, "no/such/minute")],
    )
    compacted_df = compact(archive_df, out, rows_per_file=300)
    assert collect_sorted_rows(
        read_archive(spark, f"{out}/compacted")
    ) == collect_sorted_rows(archive_df)
    files_per_day = dict(
        compacted_df.groupBy("folder_day")
        .agg(F.count_distinct("output_file"))
        .collect()
    )
    assert 2 <= files_per_day.pop("2024-12-20") <= 4
    assert files_per_day == {"2024-12-21": 1, "unknown": 1}


def test_rerun_overwrites_clean_archive_and_preserves_sibling_files(spark, out):
    Path(out).mkdir()
    Path(out, "notes.txt").write_text("keep")
    write_clean_archive(make_archive_df(spark, [(9, 9, "2020-01-01/00/00")]), out)
    clean_df = write_clean_archive(
        make_archive_df(spark, [(1, 1), (1, 1), (1, 2)]), out
    )
    assert collect_sorted_rows(clean_df, USER, "copies", "shares_millisecond") == [
        (1, 1, False),
        (1, 2, False),
    ]
    assert read_archive(spark, f"{out}/clean").count() == 2
    assert Path(out, "notes.txt").exists()


def test_repartition_by_local_time_respects_dst_and_historical_offsets(spark, out):
    dst_end_millis = 1_729_990_800_000
    expected = [
        (-1, "unknown", None),
        (0, "1970-01-01/01/00", 3600),
        (dst_end_millis - 30 * MINUTE, "2024-10-27/01/30", 3600),
        (dst_end_millis + 30 * MINUTE, "2024-10-27/01/30", 0),
        (2**63 - 1, "unknown", None),
    ]
    archive_df = make_archive_df(spark, [(1, row[0]) for row in expected])
    repartitioned_df = repartition_by_local_time(
        archive_df, out, FileLayout("hour", zone="Europe/London")
    )
    assert (
        collect_sorted_rows(
            repartitioned_df, TIMESTAMP_MILLIS, "bucket", "utc_offset_seconds"
        )
        == expected
    )


def test_restore_adds_only_missing_records_and_keeps_them_after_source_expiry(
    spark, feed, out
):
    archive_df = make_archive_df(spark, [(1, 5), (1, 5), (3, 5)])
    feed.send(*[encode_transaction(1, 5)] * 3, encode_transaction(2, 5))
    restore_missing(
        read_parquet(spark, feed.path, RECORD_SCHEMA),
        TRANSACTIONS_SUBJECT,
        archive_df,
        out,
    )

    feed.send(encode_transaction(2, 5), encode_transaction(2, 5), at=T0 + MINUTE)
    records_df = read_parquet(spark, feed.path, RECORD_SCHEMA)
    first_bucket = "2025-01-01/05/30"
    second_bucket = "2025-01-01/05/31"
    for retained_df in (records_df.filter("record_offset > 3"), records_df):
        restored_df = restore_missing(
            retained_df, TRANSACTIONS_SUBJECT, archive_df, out
        )
        assert collect_sorted_rows(restored_df, USER, "bucket") == [
            (1, first_bucket),
            (2, first_bucket),
            *[(2, second_bucket)] * 2,
        ]
    combined_df = archive_df.unionByName(read_archive(spark, f"{out}/restored"))
    assert collect_sorted_rows(
        check_completeness(records_df, TRANSACTIONS_SUBJECT, combined_df)
    ) == [(first_bucket, 4, 0), (second_bucket, 2, 0)]


@pytest.mark.parametrize("size", [3, 9])
def test_preview_shows_sample_rows_row_count_and_schema(spark, caplog, size):
    archive_df = make_archive_df(spark, [(user_id, user_id) for user_id in range(size)])
    with caplog.at_level("INFO", "txfeatures"):
        preview_rows = collect_sorted_rows(preview_archive(archive_df))
    assert len(set(preview_rows)) == min(size, 5)
    assert set(preview_rows) <= {
        (*row, size) for row in collect_sorted_rows(archive_df)
    }
    assert all(name in caplog.text for name in ARCHIVE.names)
