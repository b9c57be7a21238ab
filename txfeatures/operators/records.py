"""Convert between topic records and typed rows, for both batch and streaming DataFrames."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfeatures.functions.avro import (
    from_confluent_avro,
    extract_schema_id,
    to_confluent_avro,
)
from txfeatures.sources.registry import SchemaVersion, Subject
from txfeatures.workspace import cached

_DECODED = "_decoded"


def decode(
    records: DataFrame, subject: Subject, field_names: Sequence[str]
) -> DataFrame:
    """Return decodable records, replacing the raw value with ``field_names`` from the latest schema.

    Request only the fields you need: Spark cannot prune them from the decoder's output.
    """
    return _select_decoded(records.withColumn(_DECODED, _decoded(subject, field_names)))


def find_undecodable_records(records: DataFrame, subject: Subject) -> DataFrame:
    """Return the records that ``decode`` drops, unchanged, with a ``reason`` and their ``schema_id``.

    The reason is the first match among ``null_value``, ``bad_header``, ``unknown_schema``
    (the id is not registered under this subject) and ``bad_body``.
    """
    first_field = subject.latest.fields[0].name
    return _select_failed(
        records.withColumn(_DECODED, _decoded(subject, [first_field])), subject
    )


@contextmanager
def decoded_whole(
    records: DataFrame, subject: Subject
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield a batch's decoded and undecodable records from one pass, cached within the context.

    Each record keeps all fields of its writer schema. Fields from other schema versions are null.
    """
    value = F.col("record_value")
    parsed = records.withColumn(
        _DECODED, from_confluent_avro(value, subject.writers, subject.all_fields)
    )
    with cached(
        parsed.withColumn("record_value", F.when(F.isnull(_DECODED), value))
    ) as decode_results:
        yield _select_decoded(decode_results), _select_failed(decode_results, subject)


def _select_decoded(decode_results: DataFrame) -> DataFrame:
    passthrough_cols = [
        name
        for name in decode_results.columns
        if name not in ("record_value", _DECODED)
    ]
    return decode_results.filter(F.col(_DECODED).isNotNull()).select(
        *passthrough_cols, f"{_DECODED}.*"
    )


def _select_failed(decode_results: DataFrame, subject: Subject) -> DataFrame:
    value = F.col("record_value")
    schema_id = extract_schema_id(value)
    registered_ids = [version.schema_id for version in subject.versions]
    reason = (
        F.when(value.isNull(), "null_value")
        .when(schema_id.isNull(), "bad_header")
        .when(~schema_id.isin(registered_ids), "unknown_schema")
        .otherwise("bad_body")
    )
    failed = decode_results.filter(F.col(_DECODED).isNull()).drop(_DECODED)
    return failed.withColumns({"reason": reason, "schema_id": schema_id})


def encode(df: DataFrame, version: SchemaVersion, key: Column) -> DataFrame:
    """Add ``record_key`` and a ``record_value`` serialized as Confluent Avro using ``version``.

    Each field is read from the column of the same name, or uses its default if there is none.
    """
    input_cols = set(df.columns)
    missing_fields = [
        f.name for f in version.fields if f.name not in input_cols and not f.has_default
    ]
    if missing_fields:
        raise ValueError(
            f"schema version {version.version_no} requires {', '.join(missing_fields)}"
        )
    columns = [
        F.col(f.name) if f.name in input_cols else f.default_column()
        for f in version.fields
    ]
    return df.withColumns(
        {
            "record_key": key.cast("string").cast("binary"),
            "record_value": to_confluent_avro(
                columns, version.schema_id, version.fields
            ),
        }
    )


def _decoded(subject: Subject, field_names: Sequence[str]) -> Column:
    latest_fields = {field.name: field for field in subject.latest.fields}
    reader_fields = [latest_fields[name] for name in field_names]
    refresh_writers = (lambda: subject.current().writers) if subject.registry else None
    return from_confluent_avro(
        F.col("record_value"), subject.writers, reader_fields, refresh_writers
    )
