"""Test Avro decoding and encoding. The payloads are synthetic, and many are deliberately corrupt."""

import io
import json
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward import MALFORMED_VALUES
from tests.making import (
    REGISTRY_ROWS,
    TRANSACTIONS_SUBJECT,
    encode_length_prefixed,
    make_df,
    encode_message,
    make_avro_schema,
    collect_sorted_rows,
    encode_transaction,
    encode_varint,
)
from txfeatures import schemas
from txfeatures.functions.values import padded_key
from txfeatures.jobs.versions import read_versions, write_versions
from txfeatures.operators.records import decode, encode, find_undecodable_records
from txfeatures.sources import registry as registry_module
from txfeatures.sources.registry import (
    SchemaVersion,
    Subject,
    load_subject,
    parse_record_fields,
)

ALL_TYPES_FIELDS = {
    "flag": ("boolean", st.booleans()),
    "small": ("int", st.integers(-(2**31), 2**31 - 1)),
    "large": ({"type": "long"}, st.integers(-(2**63), 2**63 - 1)),
    "single": ("float", st.floats(width=32, allow_nan=False)),
    "precise": (["double", "null"], st.none() | st.floats(allow_nan=False)),
    "raw": ("bytes", st.binary()),
    "text": (["null", "string"], st.none() | st.text()),
}
ALL_TYPES_SCHEMA_JSON = make_avro_schema(
    [
        {"name": name, "type": avro_type}
        for name, (avro_type, _) in ALL_TYPES_FIELDS.items()
    ]
)


def make_subject(*schema_texts: str) -> Subject:
    versioned_schemas = enumerate(schema_texts, start=1)
    return Subject(
        "made",
        tuple(
            SchemaVersion(n, n, parse_record_fields(text))
            for n, text in versioned_schemas
        ),
    )


def make_topic_df(spark, *values):
    return make_df(
        spark,
        [(None, value, "t", 0, offset, 0) for offset, value in enumerate(values)],
        schemas.RECORD_SCHEMA,
    )


def round_trip_with_apache_avro(spark, body: bytes) -> bytes:
    avro = spark._jvm.org.apache.avro
    schema = avro.Schema.Parser().parse(ALL_TYPES_SCHEMA_JSON)
    decoder = avro.io.DecoderFactory.get().binaryDecoder(body, None)
    record = avro.generic.GenericDatumReader(schema).read(None, decoder)
    output_stream = spark._jvm.java.io.ByteArrayOutputStream()
    encoder = avro.io.EncoderFactory.get().directBinaryEncoder(output_stream, None)
    avro.generic.GenericDatumWriter(schema).write(record, encoder)
    return bytes(output_stream.toByteArray())


def test_transaction_encodes_to_expected_bytes(spark):
    df = make_df(
        spark, [(7, 1704067200000, -12.5, "EUR", 30)], schemas.TRANSACTION_SCHEMA
    )
    record = encode(
        df, TRANSACTIONS_SUBJECT.versions[0], padded_key(F.col("user_id"))
    ).first()
    assert record.record_key == b"07"
    assert record.record_value == bytes.fromhex(
        "00 00000001 0e 80d08fa59863 000048c1 06455552 3c"
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*(strategy for _, strategy in ALL_TYPES_FIELDS.values())), max_size=30
    )
)
def test_all_types_round_trip_and_match_apache_avro(spark, rows):
    subject = make_subject(ALL_TYPES_SCHEMA_JSON)
    input_df = make_df(spark, rows, subject.latest.spark_schema).coalesce(1)
    values = [
        row.record_value for row in encode(input_df, subject.latest, F.lit(1)).collect()
    ]
    bodies = [value[5:] for value in values]
    assert [round_trip_with_apache_avro(spark, body) for body in bodies] == bodies
    decoded_df = decode(
        make_topic_df(spark, *values).coalesce(1), subject, list(ALL_TYPES_FIELDS)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(decoded_df, "record_offset", *ALL_TYPES_FIELDS)
    ] == rows


def test_truncated_values_are_dropped_without_affecting_adjacent_records(spark):
    payload = (
        encode_transaction(70_000, 2**50, schema_id=4)
        + encode_length_prefixed("é")
        + encode_varint(1)
        + encode_length_prefixed("€" * 50)
    )
    values = [
        value for size in range(len(payload)) for value in (payload[:size], payload)
    ]
    decoded_df = decode(
        make_topic_df(spark, *values).coalesce(1),
        TRANSACTIONS_SUBJECT,
        ["user_id", "memo"],
    )
    expected = [(offset, 70_000, "€" * 50) for offset in range(1, len(values), 2)]
    assert (
        collect_sorted_rows(decoded_df, "record_offset", "user_id", "memo") == expected
    )


def test_each_record_is_decoded_or_quarantined_with_raw_bytes(spark):
    records_df = make_topic_df(
        spark, *MALFORMED_VALUES, encode_transaction(1, 1) + b"spare"
    )
    assert collect_sorted_rows(
        decode(records_df, TRANSACTIONS_SUBJECT, ["user_id"]), "user_id"
    ) == [(1,)]
    undecodable_rows = collect_sorted_rows(
        find_undecodable_records(records_df, TRANSACTIONS_SUBJECT),
        "record_offset",
        "record_value",
        "reason",
    )
    assert [value for _, value, _ in undecodable_rows] == MALFORMED_VALUES
    leading_reasons = "null_value bad_header bad_header bad_body bad_header unknown_schema unknown_schema"
    assert [reason for *_, reason in undecodable_rows] == leading_reasons.split() + [
        "bad_body"
    ] * (len(undecodable_rows) - 7)


def test_utf8_validation_matches_python_decoder(spark):
    boundary_bytes = (
        b"\x00\x7f\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xdf\xe0\xed\xef\xf0\xf4\xf5"
    )
    byte_sequences = [
        bytes(seq)
        for length in (1, 2, 3, 4)
        for seq in product(boundary_bytes, repeat=length)
    ]
    records_df = make_topic_df(
        spark, *(encode_transaction(1, 1, currency=seq) for seq in byte_sequences)
    )
    decoded_rows = collect_sorted_rows(
        decode(records_df, TRANSACTIONS_SUBJECT, ["currency"]), "currency"
    )
    valid_sequences = (
        seq for seq in byte_sequences if seq.decode(errors="ignore").encode() == seq
    )
    assert decoded_rows == sorted((seq.decode(),) for seq in valid_sequences)


def test_values_are_decoded_once(spark):
    decoded_df = decode(
        make_topic_df(spark, encode_transaction(1, 1)),
        TRANSACTIONS_SUBJECT,
        ["user_id", "amount"],
    )
    plan = (
        decoded_df.filter("user_id > 0")._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("ArrowEvalPython") == 1


def test_encode_rejects_missing_or_null_required_field(spark):
    df = make_df(spark, [(None, 1, 1.0, "EUR", 30)], schemas.TRANSACTION_SCHEMA)
    with pytest.raises(ValueError, match="requires currency"):
        encode(df.drop("currency"), TRANSACTIONS_SUBJECT.latest, F.lit(1))
    with pytest.raises(Exception, match="user_id must not be null"):
        encode(df, TRANSACTIONS_SUBJECT.latest, F.lit(1)).collect()


def test_registry_sorts_versions_and_rejects_unknown_subjects_and_unsupported_types(
    spark,
):
    registry_df = make_df(spark, REGISTRY_ROWS[::-1], schemas.REGISTRY_ENTRY_SCHEMA)
    assert load_subject(registry_df, "transactions") == TRANSACTIONS_SUBJECT
    with pytest.raises(LookupError):
        load_subject(registry_df, "other")
    for avro_type in (["int", "string"], {"type": "array", "items": "int"}, "null"):
        with pytest.raises(ValueError, match="unsupported"):
            parse_record_fields(make_avro_schema([{"name": "x", "type": avro_type}]))


def test_fetches_subject_from_schema_registry(monkeypatch):
    # The URL and responses are fake; no connection is made.
    versions_url = "http://registry.invalid/subjects/transactions-value/versions"
    responses = {versions_url: [3, 1, 2]} | {
        f"{versions_url}/{version}": {
            "id": schema_id,
            "version": version,
            "schema": schema_text,
        }
        for schema_id, subject, version, schema_text in REGISTRY_ROWS
        if subject == TRANSACTIONS_SUBJECT.name
    }
    monkeypatch.setattr(
        registry_module,
        "urlopen",
        lambda url, timeout: io.StringIO(json.dumps(responses[url])),
    )
    assert (
        registry_module.fetch_subject("http://registry.invalid/", "transactions")
        == TRANSACTIONS_SUBJECT
    )


def test_schema_evolution_widens_types_applies_defaults_and_preserves_explicit_nulls(
    spark, out
):
    note_field = {"name": "note", "type": ["string", "null"], "default": "none"}
    subject = make_subject(
        make_avro_schema(
            [{"name": "id", "type": "int"}, {"name": "gone", "type": "int"}]
        ),
        make_avro_schema([{"name": "id", "type": "long"}, note_field]),
    )
    records_df = make_topic_df(
        spark,
        encode_message(1, encode_varint(5), encode_varint(6)),
        encode_message(2, encode_varint(2**40), encode_varint(1)),
    )
    expected = [(5, "none"), (2**40, None)]
    assert (
        collect_sorted_rows(decode(records_df, subject, ["id", "note"]), "id", "note")
        == expected
    )

    for _ in range(2):
        write_versions(records_df, subject, out)
    assert spark.read.parquet(f"{out}/version_no=1").columns[2:] == ["id", "gone"]
    assert (
        collect_sorted_rows(read_versions(spark, subject, out), "id", "note")
        == expected
    )
