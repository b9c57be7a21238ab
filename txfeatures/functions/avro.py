"""Confluent Avro wire format: magic byte 0, a four-byte big-endian schema id, then a flat record.

Spark's ``from_avro`` needs a separate package, takes a single writer schema and accepts invalid
UTF-8. The encoder and decoder here are vectorized over Arrow batches, processing one field of all
records at a time, so Python overhead is per field rather than per record.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType

HEADER_BYTES = 5

# Arrow type for each Avro primitive type.
ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "bytes": pa.binary(),
    "string": pa.string(),
}
_FLOATS = {"float": np.dtype("<f4"), "double": np.dtype("<f8")}

# The well-formed byte sequences of UTF-8 (RFC 3629, section 4).
_UTF8_CHAR_PATTERNS = (
    r"[\x00-\x7f]",
    r"[\xc2-\xdf][\x80-\xbf]",
    r"(?:\xe0[\xa0-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]|\xed[\x80-\x9f])[\x80-\xbf]",
    r"(?:\xf0[\x90-\xbf]|[\xf1-\xf3][\x80-\xbf]|\xf4[\x80-\x8f])[\x80-\xbf]{2}",
)
_UTF8_PATTERN = rf"\A(?:{'|'.join(_UTF8_CHAR_PATTERNS)})*\z"


class Field(NamedTuple):
    """A field of a flat Avro record. ``null_branch`` is the index of null in its union, if any."""

    name: str
    kind: str
    null_branch: int | None = None
    has_default: bool = False
    default: Any = None

    @property
    def spark_type(self) -> DataType:
        return from_arrow_type(ARROW_TYPES[self.kind])

    def default_column(self) -> Column:
        return F.lit(self.default).cast(self.spark_type)


# Writer schema fields, keyed by schema id.
WriterSchemas = Mapping[int, Sequence[Field]]


def header(schema_id: int) -> bytes:
    """Return the wire format header: the magic byte followed by the schema id."""
    return schema_id.to_bytes(HEADER_BYTES, "big")


def extract_schema_id(value: Column) -> Column:
    """Return the schema id from a value's header, or null if the header is invalid."""
    has_valid_header = (F.length(value) >= HEADER_BYTES) & (
        F.substring(value, 1, 1) == F.lit(b"\0")
    )
    return F.when(
        has_valid_header, F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    )


def from_confluent_avro(
    value: Column,
    writer_schemas: WriterSchemas,
    reader_fields: Sequence[Field],
    refresh_schemas: Callable[[], WriterSchemas] | None = None,
) -> Column:
    """Decode a value into a struct of ``reader_fields``, or null if decoding fails.

    The schema id in each header selects an entry of ``writer_schemas``. Every field of that schema
    must decode, even if it is not requested. Reader fields missing from it use their defaults. On
    an unknown schema id, ``refresh_schemas`` is called at most once per task.
    """
    result_type = pa.struct(
        [(field.name, ARROW_TYPES[field.kind]) for field in reader_fields]
    )

    def has_unknown_schema_id(prefix: bytes | None) -> bool:
        has_valid_header = (
            prefix is not None and len(prefix) == HEADER_BYTES and prefix[0] == 0
        )
        return has_valid_header and int.from_bytes(prefix, "big") not in writer_schemas

    def decode(values: pa.Array) -> pa.Array:
        nonlocal writer_schemas, refresh_schemas
        headers = pc.binary_slice(values, 0, HEADER_BYTES)
        if refresh_schemas and any(
            map(has_unknown_schema_id, headers.unique().to_pylist())
        ):
            writer_schemas, refresh_schemas = refresh_schemas(), None
        chunks = [pa.array([], result_type)]
        take_indices = np.full(len(values), -1)
        for schema_id, fields in writer_schemas.items():
            rows = np.flatnonzero(pc.equal(headers, header(schema_id)).fill_null(False))
            reader = _VectorizedReader(values.take(rows))
            decoded = {field.name: reader.field(field) for field in fields}
            columns = [
                _resolve_field(field, decoded.get(field.name), len(rows))
                for field in reader_fields
            ]
            take_indices[rows[reader.ok]] = sum(map(len, chunks)) + np.flatnonzero(
                reader.ok
            )
            chunks.append(pa.StructArray.from_arrays(columns, type=result_type))
        return pa.concat_arrays(chunks).take(
            pa.array(take_indices, mask=take_indices < 0)
        )

    # Mark as nondeterministic so Spark does not decode once for a filter and again for a projection.
    return F.arrow_udf(decode, from_arrow_type(result_type)).asNondeterministic()(value)


def to_confluent_avro(
    columns: Sequence[Column], schema_id: int, fields: Sequence[Field]
) -> Column:
    """Encode ``columns`` as Confluent Avro. They must be in the same order as ``fields``."""

    def encode(*arrays: pa.Array) -> pa.Array:
        encoded_fields = [
            _encode_field(field, array) for field, array in zip(fields, arrays)
        ]
        return pc.binary_join_element_wise(header(schema_id), *encoded_fields, b"")

    typed_columns = [
        column.cast(field.spark_type)
        for column, field in zip(columns, fields, strict=True)
    ]
    return F.arrow_udf(encode, "binary")(*typed_columns)


def _resolve_field(field: Field, values: pa.Array | None, num_rows: int) -> pa.Array:
    arrow_type = ARROW_TYPES[field.kind]
    if values is None:
        return pa.repeat(pa.scalar(field.default, arrow_type), num_rows)
    return values.cast(arrow_type, safe=False)


class _VectorizedReader:
    """Batch Avro reader with one cursor per record. ``ok`` is false for records that fail."""

    def __init__(self, values: pa.Array):
        _, offsets_buffer, self.buffer = values.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
        self.data = np.frombuffer(self.buffer, np.uint8)
        self.position = offsets[:-1] + HEADER_BYTES
        self.end = offsets[1:]
        self.ok = np.ones(len(values), bool)

    def field(self, field: Field) -> pa.Array:
        present = self.ok.copy()
        if field.null_branch is not None:
            branch = self._varint(present)
            self.ok &= (branch == 0) | (branch == 1)
            present = self.ok & (branch != field.null_branch)
        if field.kind in ("bytes", "string"):
            data = self._counted_bytes(present)
            return data if field.kind == "bytes" else self._text(data)
        return pa.array(self._number(field.kind, present), mask=~present)

    def _number(self, avro_type: str, present: np.ndarray) -> np.ndarray:
        if avro_type in _FLOATS:
            return self._fixed(_FLOATS[avro_type], present)
        if avro_type == "boolean":
            byte = self._fixed(np.dtype(np.uint8), present)
            self.ok &= byte <= 1
            return byte == 1
        number = self._varint(present)
        narrowed = number.astype(np.int32 if avro_type == "int" else np.int64)
        self.ok &= narrowed == number
        return narrowed

    def _holding(self, rows: np.ndarray, num_bytes: int) -> np.ndarray:
        in_bounds = self.end[rows] - self.position[rows] >= num_bytes
        self.ok[rows[~in_bounds]] = False
        return rows[in_bounds]

    def _varint(self, present: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(present), np.uint64)
        rows, shift = np.flatnonzero(present), 0
        while rows.size and shift < 64:
            rows = self._holding(rows, 1)
            byte = self.data[self.position[rows]]
            self.position[rows] += 1
            zigzag[rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            if shift == 63:
                self.ok[rows[byte > 1]] = False
            rows, shift = rows[byte >= 0x80], shift + 7
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag.view(np.int64) & 1)

    def _fixed(self, dtype: np.dtype, present: np.ndarray) -> np.ndarray:
        rows = self._holding(np.flatnonzero(present), dtype.itemsize)
        byte_indices = self.position[rows, None] + np.arange(dtype.itemsize)
        self.position[rows] += dtype.itemsize
        numbers = np.zeros(len(present), dtype)
        numbers[rows] = self.data[byte_indices.ravel()].view(dtype)
        return numbers

    def _counted_bytes(self, present: np.ndarray) -> pa.Array:
        length = self._varint(present)
        self.ok &= (length >= 0) & (length <= self.end - self.position)
        start, self.position = self.position, self.position + np.where(
            self.ok, length, 0
        )
        # Split the buffer at every start and end offset; even-indexed slices hold the field values.
        offsets = np.append(np.column_stack([start, self.position]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), self.buffer]
        slices = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return slices.take(pa.array(2 * np.arange(len(start)), mask=~present))

    def _text(self, data: pa.Array) -> pa.Array:
        """Decode UTF-8, validating per value only if an invalid one fails the whole Arrow cast."""
        try:
            return data.cast(pa.string())
        except pa.ArrowInvalid:
            valid = pc.match_substring_regex(data, _UTF8_PATTERN).fill_null(True)
            self.ok &= valid.to_numpy(zero_copy_only=False)
            return pc.if_else(valid, data, b"").cast(pa.string())


def _encode_field(field: Field, values: pa.Array) -> pa.Array:
    if field.null_branch is None:
        if values.null_count:
            raise ValueError(f"field {field.name} must not be null")
        return _encode_primitive(field.kind, values)
    null_tag = bytes([2 * field.null_branch])
    value_tag = bytes([2 - 2 * field.null_branch])
    payloads = _encode_primitive(field.kind, values.drop_null())
    tagged = pc.binary_join_element_wise(value_tag, payloads, b"")
    return pc.replace_with_mask(
        pa.repeat(null_tag, len(values)), values.is_valid(), tagged
    )


def _encode_primitive(avro_type: str, values: pa.Array) -> pa.Array:
    if avro_type in ("int", "long"):
        return _encode_varints(values)
    if avro_type in _FLOATS:
        numbers = values.to_numpy().astype(_FLOATS[avro_type])
        return _build_binary_array(
            numbers.view(np.uint8), np.full(len(numbers), numbers.itemsize)
        )
    if avro_type == "boolean":
        return pc.if_else(values, b"\1", b"\0")
    data = values.cast(pa.binary())
    return pc.binary_join_element_wise(
        _encode_varints(pc.binary_length(data)), data, b""
    )


def _encode_varints(values: pa.Array) -> pa.Array:
    numbers = values.to_numpy().astype(np.int64)
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    shifted = zigzag[:, None] >> np.arange(0, 64, 7, dtype=np.uint64)
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    data = (shifted.astype(np.uint8) & 0x7F) | ((shifted > 0x7F).astype(np.uint8) << 7)
    return _build_binary_array(data[byte_mask], byte_mask.sum(axis=1))


def _build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
