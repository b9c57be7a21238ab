"""Test archives with a low limit on records per file."""

from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.making import (
    T0,
    TRANSACTIONS_SUBJECT,
    make_arrow_table,
    dying_at_move,
    delete_last_commit,
    collect_sorted_rows,
    encode_transaction,
)
from txfeatures.functions.clock import MINUTE
from txfeatures.sinks import small_files
from txfeatures.sinks.folders import (
    PARTITION_GRANULARITIES,
    FileLayout,
    append_batch,
    split_bucket,
)
from txfeatures.streaming import files as archiving
from txfeatures.streaming.files import PROVENANCE, list_files, start_archive
from txfeatures.streaming.runner import await_termination

MANIFEST_COLUMNS = (
    "bucket",
    "rotation",
    "partitions",
    "first_offset",
    "last_offset",
    "record_count",
)


def disable_small_file_writer():
    return patch.object(small_files, "applies_to", return_value=False)


def make_single_bucket_df(spark, num_rows: int, bucket: str = "2025-01-01/05/30"):
    routing_columns = {
        "partition_id": F.lit(0),
        "bucket": F.lit(bucket),
        small_files.SHARE: F.lit(0),
    }
    return split_bucket(
        spark.range(num_rows).toDF("record_offset").withColumns(routing_columns)
    )


def write_single_file(output_dir: str, rows: list[tuple], **options) -> Path:
    path = Path(output_dir, "dt=2025-01-01/made.parquet")
    path.parent.mkdir(parents=True)
    pq.write_table(make_arrow_table(rows, PROVENANCE), path, **options)
    return path


def test_small_files_have_no_sidecar_files_and_are_not_listed_on_driver(
    spark, feed, run, out
):
    layout = FileLayout(max_records=2)
    feed.send(*[encode_transaction(1, 1)] * 99)
    await_termination(
        start_archive(feed.stream, TRANSACTIONS_SUBJECT, out, run, layout)
    )

    manifest_df = list_files(spark, out, layout)
    assert not manifest_df.inputFiles()
    file_paths = Path(out, "dt=2025-01-01/hh=05/mm=30").iterdir()
    file_row_counts = sorted(
        (path.name, pq.read_metadata(path).num_rows) for path in file_paths
    )
    assert (
        collect_sorted_rows(manifest_df, "file_name", "record_count") == file_row_counts
    )
    assert [num_rows for _, num_rows in file_row_counts] == [2] * 49 + [1]


@pytest.mark.parametrize("depth", PARTITION_GRANULARITIES)
def test_archive_output_is_consistent_across_file_systems(
    spark, feed, run, out, depth, monkeypatch
):
    monkeypatch.setattr(small_files, "RECORDS_PER_SHARE", 7)
    layout = FileLayout(depth, 3)
    mounted_path = f"{out}/on a mount"
    fallback_path = f"{out}/other"
    start_query = partial(
        start_archive, feed.stream, TRANSACTIONS_SUBJECT, layout=layout
    )
    for partition, num_rows, timestamp in (
        (0, 20, T0),
        (9, 4, T0),
        (0, 8, T0 + MINUTE),
        (0, 3, T0),
    ):
        feed.send(
            *(encode_transaction(user_id, 1) for user_id in range(num_rows)),
            partition=partition,
            at=timestamp,
        )
    await_termination(start_query(mounted_path, run.part("mounted")))
    with disable_small_file_writer():
        await_termination(start_query(fallback_path, run.part("other")))
        expected = collect_sorted_rows(
            list_files(spark, fallback_path, layout), *MANIFEST_COLUMNS
        )

    for path in (mounted_path, fallback_path):
        assert (
            collect_sorted_rows(list_files(spark, path, layout), *MANIFEST_COLUMNS)
            == expected
        )
    assert (
        spark.read.parquet(mounted_path).schema
        == spark.read.parquet(fallback_path).schema
    )
    assert collect_sorted_rows(spark.read.parquet(mounted_path)) == collect_sorted_rows(
        spark.read.parquet(fallback_path)
    )


def test_restart_does_not_overwrite_or_duplicate_small_files(spark, feed, run, out):
    layout = FileLayout(max_records=2)
    for _ in range(2):
        feed.send(*[encode_transaction(1, 1)] * 3)
        await_termination(
            start_archive(feed.stream, TRANSACTIONS_SUBJECT, out, run, layout)
        )
        delete_last_commit(run.checkpoint)
    manifest_rows = collect_sorted_rows(
        list_files(spark, out, layout), "rotation", "first_offset", "last_offset"
    )
    assert manifest_rows == [(1, 0, 1), (1, 2, 2), (2, 3, 4), (2, 5, 5)]


def test_files_from_incomplete_write_are_not_published(spark, out):
    append = partial(append_batch, make_single_bucket_df(spark, 5), out, "made.0")
    with dying_at_move():
        append(FileLayout(max_records=1), small_files.write_shares)
    Path(out, "_batches/made.0/_SUCCESS").unlink()
    append(FileLayout(max_records=2), small_files.write_shares)
    assert collect_sorted_rows(spark.read.parquet(out), "record_offset") == [
        (offset,) for offset in range(5)
    ]


def test_records_in_unknown_time_bucket_are_written_and_listed(spark, out):
    layout = FileLayout(max_records=2)
    small_files.write_shares(make_single_bucket_df(spark, 3, "unknown"), out, layout)
    manifest_rows = collect_sorted_rows(
        list_files(spark, out, layout), "bucket", "record_count"
    )
    assert manifest_rows == [("unknown", 1), ("unknown", 2)]
    with disable_small_file_writer():
        assert (
            collect_sorted_rows(
                list_files(spark, out, layout), "bucket", "record_count"
            )
            == manifest_rows
        )


@pytest.mark.parametrize("listed, numbered", [(2, 12), (1, 17)])
def test_only_large_groups_get_row_numbers_unless_key_limit_is_exceeded(
    spark, feed, run, out, monkeypatch, listed, numbered
):
    monkeypatch.setattr(small_files, "RECORDS_PER_SHARE", 4)
    monkeypatch.setattr(archiving, "MAX_PROBED_KEYS", listed, raising=False)
    layout = FileLayout(max_records=4)
    original_fn = archiving.running_over_points
    input_counts = []

    def spy_running_over_points(rows, *args):
        input_counts.append(rows.count())
        return original_fn(rows, *args)

    monkeypatch.setattr(archiving, "running_over_points", spy_running_over_points)
    for partition, num_rows in enumerate((1, 4, 5, 7)):
        feed.send(*[encode_transaction(1, 1)] * num_rows, partition=partition)
    with patch.object(
        small_files, "write_shares", wraps=small_files.write_shares
    ) as write_spy:
        await_termination(
            start_archive(feed.stream, TRANSACTIONS_SUBJECT, out, run, layout)
        )

    assert input_counts == [numbered]
    assert write_spy.call_args.args[3:] == (
        17,
    ), "the writer has to count the records again"
    manifest_rows = collect_sorted_rows(
        list_files(spark, out, layout), "first_offset", "last_offset"
    )
    assert manifest_rows == [(0, 0), (1, 4), (5, 8), (9, 9), (10, 13), (14, 16)]


def test_archives_duplicate_offsets_and_null_offsets_timestamps_and_partitions(
    spark, feed, run, out, monkeypatch
):
    monkeypatch.setattr(small_files, "RECORDS_PER_SHARE", 2)
    layout = FileLayout(max_records=2)
    minute_bucket = "2025-01-01/05/30"
    # Synthetic batch containing only undecodable values.
    feed.send(None, b"junk")
    await_termination(
        start_archive(feed.stream, TRANSACTIONS_SUBJECT, out, run, layout)
    )
    assert collect_sorted_rows(list_files(spark, out, layout)) == []

    metadata_rows = [(0, offset, T0 * 1000) for offset in (None, 1, 2, 2, 3)]
    metadata_rows += [(None, offset, None) for offset in (4, 5, 6)] + [(1, None, None)]
    feed.add(
        [
            (None, encode_transaction(1, 1), "made", *metadata)
            for metadata in metadata_rows
        ]
    )
    await_termination(
        start_archive(feed.stream, TRANSACTIONS_SUBJECT, out, run, layout)
    )
    assert collect_sorted_rows(list_files(spark, out, layout), *MANIFEST_COLUMNS) == [
        (minute_bucket, 2, [0], 1, 1, 2),
        (minute_bucket, 2, [0], 2, 2, 2),
        (minute_bucket, 2, [0], 3, 3, 1),
        ("unknown", 2, [], 4, 5, 2),
        ("unknown", 2, [], 6, 6, 1),
        ("unknown", 2, [1], None, None, 1),
    ]


def test_list_files_reads_only_footer_of_single_partition_file(spark, out):
    path = write_single_file(out, [(3, 7, 1), (3, None, 1), (3, -(2**63), 1)])
    # Deliberately corrupt the first page so that only the footer is readable.
    with path.open("r+b") as file:
        file.seek(4)
        file.write(b"\xff" * 16)
    manifest_rows = collect_sorted_rows(
        list_files(spark, out, FileLayout("day", 3)), *MANIFEST_COLUMNS
    )
    assert manifest_rows == [("2025-01-01", 1, [3], -(2**63), 7, 3)]


@pytest.mark.parametrize(
    "rows, options, expected",
    [
        ([(0, 5, 1), (4, 6, 1), (9, 7, 1)], {}, (1, [0, 4, 9], 5, 7, 3)),
        ([(0, 5, 2), (0, 6, 1)], {"row_group_size": 1}, (1, [0], 5, 6, 2)),
        ([(0, 5, 1), (0, 6, 1)], {"write_statistics": False}, (1, [0], 5, 6, 2)),
        ([], {}, (None, [], None, None, 0)),
    ],
    ids=["partitions", "row groups", "no statistics", "empty"],
)
def test_list_files_scans_rows_when_footer_statistics_are_insufficient(
    spark, out, rows, options, expected
):
    write_single_file(out, rows, **options)
    assert collect_sorted_rows(
        list_files(spark, out, FileLayout("day", 3)), *MANIFEST_COLUMNS[1:]
    ) == [expected]
