"""Helpers for building small test inputs. All data is synthetic; some is deliberately malformed."""

import json
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, repeat
from pathlib import Path
from unittest.mock import DEFAULT, patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txfeatures import fs, schemas
from txfeatures.sources.registry import SchemaVersion, Subject, parse_record_fields
from txfeatures.sources.tables import stream_parquet

# 2025-01-01 00:00 UTC
T0 = 1_735_689_600_000

_V1_FIELDS = [
    {"name": "user_id", "type": "int"},
    {"name": "transaction_timestamp_millis", "type": "long"},
    {"name": "amount", "type": "float"},
    {"name": "currency", "type": "string"},
    {"name": "counterpart_id", "type": "int"},
]
_V2_FIELDS = [*_V1_FIELDS, {"name": "channel", "type": "string", "default": "unknown"}]
_V3_FIELDS = [
    *_V2_FIELDS,
    {"name": "memo", "type": ["null", "string"], "default": None},
]
_FACT_FIELDS = [*_V1_FIELDS[:2], {"name": "total_transactions_count", "type": "long"}]


def make_avro_schema(fields: list[dict]) -> str:
    return json.dumps({"type": "record", "name": "Made", "fields": fields})


REGISTRY_ROWS = [
    (1, "transactions-value", 1, make_avro_schema(_V1_FIELDS)),
    (2, "ml-features-historical-value", 1, make_avro_schema(_FACT_FIELDS)),
    (3, "transactions-value", 2, make_avro_schema(_V2_FIELDS)),
    (4, "transactions-value", 3, make_avro_schema(_V3_FIELDS)),
]


def _build_subject(name: str) -> Subject:
    subject_rows = (row for row in REGISTRY_ROWS if row[1] == name)
    return Subject(
        name,
        tuple(
            SchemaVersion(schema_id, version, parse_record_fields(text))
            for schema_id, _, version, text in subject_rows
        ),
    )


TRANSACTIONS_SUBJECT = _build_subject("transactions-value")
FACTS_SUBJECT = _build_subject("ml-features-historical-value")


def encode_varint(number: int) -> bytes:
    zigzag = -2 * number - 1 if number < 0 else 2 * number
    encoded = bytearray()
    while zigzag > 127:
        encoded.append(zigzag % 128 + 128)
        zigzag //= 128
    return bytes([*encoded, zigzag])


def encode_length_prefixed(text: str | bytes) -> bytes:
    data = text.encode() if isinstance(text, str) else text
    return encode_varint(len(data)) + data


def encode_message(schema_id: int, *encoded_fields: bytes) -> bytes:
    return b"\0" + struct.pack(">I", schema_id) + b"".join(encoded_fields)


def encode_transaction(
    user_id, millis, amount=1.0, currency="EUR", counterpart=30, schema_id=1
) -> bytes:
    """Encode a transaction with the five v1 fields. Callers can append fields of later versions."""
    amount_and_currency = struct.pack("<f", amount) + encode_length_prefixed(currency)
    return encode_message(
        schema_id,
        encode_varint(user_id),
        encode_varint(millis),
        amount_and_currency,
        encode_varint(counterpart),
    )


def encode_fact(user_id: int, millis: int, count: int) -> bytes:
    return encode_message(
        2, encode_varint(user_id), encode_varint(millis), encode_varint(count)
    )


def make_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from row tuples, with timestamps given as epoch microseconds."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_archive_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build an archive DataFrame from tuples of user ID, timestamp and an optional bucket."""
    archive_rows = [
        (
            user_id,
            millis,
            1.0,
            "EUR",
            30,
            f"topics/t/{bucket[0] if bucket else '2025-01-01/05/30'}/f",
        )
        for user_id, millis, *bucket in rows
    ]
    return make_df(spark, archive_rows, schemas.ARCHIVE)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class FileStreamSource:
    """A Parquet streaming source backed by a directory that tests add files to one at a time."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: Path,
        schema: StructType = schemas.RECORD_SCHEMA,
    ):
        source_dir.mkdir(parents=True)
        self.path = str(source_dir)
        self.schema = schema
        self.stream = stream_parquet(spark, self.path, schema)
        self._files = 0
        self._offset = 0

    def add(self, rows: list[tuple]) -> None:
        self._files += 1
        temp_path = Path(self.path) / f".{self._files}"
        pq.write_table(make_arrow_table(rows, self.schema), temp_path)
        temp_path.rename(temp_path.with_name(f"{self._files}.parquet"))

    def send(self, *values: bytes | None, at: int = T0, partition: int = 0) -> None:
        """Append one record per value, assigning consecutive offsets."""
        values_with_offsets = enumerate(values, self._offset)
        self.add(
            [
                (None, value, "made", partition, offset, at * 1000)
                for offset, value in values_with_offsets
            ]
        )
        self._offset += len(values)

    def send_times(self, *events: tuple[int, int]) -> None:
        """Append one transaction per (user ID, timestamp) pair."""
        self.send(*(encode_transaction(user_id, millis) for user_id, millis in events))


@contextmanager
def dying_at_move(survived: int = 0) -> Iterator[None]:
    """Make ``fs.move`` fail after ``survived`` successful calls and expect the block to raise."""
    side_effects = chain(repeat(DEFAULT, survived), repeat(InterruptedError))
    move_patch = patch.object(fs, "move", wraps=fs.move, side_effect=side_effects)
    with move_patch, pytest.raises(InterruptedError):
        yield


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(checkpoint) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
