import pytest
from pyspark.errors import StreamingQueryException

from tests.making import (
    TRANSACTIONS_SUBJECT,
    FileStreamSource,
    make_df,
    delete_last_commit,
    collect_sorted_rows,
)
from txfeatures.functions.avro import Field
from txfeatures.jobs.intake import split_submissions
from txfeatures.operators import submissions
from txfeatures.operators.records import decode
from txfeatures.schemas import SUBMISSION_SCHEMA
from txfeatures.sinks.commits import CommitLog
from txfeatures.sources.topics import FolderTopic
from txfeatures.streaming.publish import start_publisher
from txfeatures.streaming.runner import await_termination

VALID_SUBMISSION = ("007", -1, 0.125, " eur", "-30")
INVALID_SUBMISSION = ("+7", None, 1e39, None, "2147483648")


@pytest.fixture
def submitted(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "submitted", SUBMISSION_SCHEMA)


def test_publisher_retry_does_not_duplicate_published_or_rejected_rows(
    spark, submitted, run, out
):
    topic = FolderTopic(spark, f"{out}/topic", "made")
    rejected_log = CommitLog(spark, f"{out}/rejected", SUBMISSION_SCHEMA)
    for rows in (
        [(1, *VALID_SUBMISSION), (2, *INVALID_SUBMISSION)],
        [(3, *VALID_SUBMISSION)],
    ):
        submitted.add(rows)
        await_termination(
            start_publisher(
                submitted.stream, TRANSACTIONS_SUBJECT, topic, run, rejected_log.append
            )
        )
        delete_last_commit(run.checkpoint)

    fields = TRANSACTIONS_SUBJECT.latest.spark_schema.names
    published_rows = collect_sorted_rows(
        decode(topic.read(), TRANSACTIONS_SUBJECT, fields), "record_key", *fields
    )
    assert (
        published_rows
        == [(b"07", 7, -1, pytest.approx(0.12), " eur", -30, "unknown", None)] * 2
    )
    assert collect_sorted_rows(rejected_log.read()) == [(2, *INVALID_SUBMISSION)]


def test_strict_publisher_fails_entire_batch_on_invalid_submission(
    spark, submitted, run, out
):
    topic = FolderTopic(spark, out, "made")
    submitted.add([(1, *VALID_SUBMISSION), (2, *INVALID_SUBMISSION)])
    with pytest.raises(
        StreamingQueryException, match="submission 2: user_id is not_integer"
    ):
        await_termination(
            start_publisher(submitted.stream, TRANSACTIONS_SUBJECT, topic, run, None)
        )
    assert topic.read().isEmpty()


def test_each_submission_is_routed_to_exactly_one_output(spark, out):
    valid_df, rejected_df = split_submissions(
        make_df(
            spark, [(1, *VALID_SUBMISSION), (2, *INVALID_SUBMISSION)], SUBMISSION_SCHEMA
        ),
        out,
    )
    assert collect_sorted_rows(valid_df, "submission_id", "user_id") == [(1, 7)]
    assert collect_sorted_rows(submissions.find_validation_errors(rejected_df)) == [
        (2, "amount", "out_of_range"),
        (2, "counterpart_id", "out_of_range"),
        (2, "currency", "missing"),
        (2, "occurred_at", "missing"),
        (2, "user_id", "not_integer"),
    ]


def test_validation_uses_registered_field_types(spark):
    widened_fields = [
        Field("amount", "double"),
        Field("currency", "string", 0),
        Field("counterpart_id", "long"),
    ]
    valid_df = submissions.valid(
        make_df(spark, [(2, *INVALID_SUBMISSION)], SUBMISSION_SCHEMA), widened_fields
    )
    assert collect_sorted_rows(valid_df) == [(2, 1e39, None, 2**31)]
