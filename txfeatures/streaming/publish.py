"""Producer that validates the backend's submissions and publishes them keyed by user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txfeatures.functions.values import padded_key
from txfeatures.operators import records, submissions
from txfeatures.schemas import USER
from txfeatures.sources.registry import Subject
from txfeatures.sources.topics import Topic
from txfeatures.streaming.runner import BatchSink, Run, start_batch_sink


def encode_valid_submissions(submissions_df: DataFrame, subject: Subject) -> DataFrame:
    """Encode valid submissions as records using the subject's latest schema.

    Submission ids increase in submission order, so they serve as offsets for a file-backed topic.
    """
    valid = submissions.valid(submissions_df, subject.latest.fields)
    encoded = records.encode(valid, subject.latest, padded_key(F.col(USER)))
    offset = F.col("submission_id").alias("record_offset")
    return encoded.select("record_key", "record_value", offset)


def start_publisher(
    submissions_df: DataFrame,
    subject: Subject,
    topic: Topic,
    run: Run,
    dead_letter_sink: BatchSink | None,
) -> StreamingQuery:
    """Publish a stream of submissions, routing invalid ones unchanged to ``dead_letter_sink``.

    Without that sink, a batch with an invalid submission fails before any of it is published.
    """
    fields = subject.latest.fields

    def publish(batch: DataFrame, label: str) -> None:
        if dead_letter_sink:
            dead_letter_sink(submissions.rejected(batch, fields), label)
        elif error := submissions.find_validation_errors(batch, fields).first():
            raise ValueError("submission {}: {} is {}".format(*error))
        topic.append(encode_valid_submissions(batch, subject), label)

    return start_batch_sink(submissions_df, publish, run)
