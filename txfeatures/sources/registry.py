"""Read-only access to a topic's Avro value schemas in the schema registry."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow.parquet as pq
from pyarrow import ArrowException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txfeatures import fs
from txfeatures.functions.avro import ARROW_TYPES, Field, WriterSchemas
from txfeatures.operators.bounded import collect_small
from txfeatures.schemas import REGISTRY_ENTRY_SCHEMA, build_schema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SchemaVersion:
    schema_id: int
    version_no: int
    fields: tuple[Field, ...]

    @property
    def spark_schema(self) -> StructType:
        return build_schema(**{field.name: field.spark_type for field in self.fields})


@dataclass(frozen=True)
class Subject:
    """All registered versions of a topic's value schema, oldest first.

    ``registry`` is an optional callback that reloads them, so running jobs pick up new versions.
    """

    name: str
    versions: tuple[SchemaVersion, ...]
    registry: Callable[[], "Subject"] | None = None

    @property
    def latest(self) -> SchemaVersion:
        return self.versions[-1]

    @property
    def writers(self) -> WriterSchemas:
        return {version.schema_id: version.fields for version in self.versions}

    @property
    def all_fields(self) -> list[Field]:
        """The union of fields across all versions, each with its latest type and no default."""
        types = {
            field.name: field.kind
            for version in self.versions
            for field in version.fields
        }
        return [Field(name, avro_type) for name, avro_type in types.items()]

    def current(self) -> "Subject":
        return self.registry() if self.registry else self


def open_live_subject(spark: SparkSession, address: str, topic_name: str) -> Subject:
    """Open a refreshable subject from a schema registry URL or a schema table path.

    Tasks query the registry directly, so a table on storage that only Spark can access is loaded
    just once and a warning is logged.
    """
    if address.startswith(("http://", "https://")):
        loader = partial(fetch_subject, address, topic_name)
        return replace(loader(), registry=loader)
    loader = partial(_read_subject, fs.qualify_path(spark, address), topic_name)
    try:
        return replace(loader(), registry=loader)
    except (ArrowException, OSError) as error:
        log.warning(
            "new schema versions will need a restart, as Arrow cannot read them: %s",
            error,
        )
        return load_subject(
            spark.read.schema(REGISTRY_ENTRY_SCHEMA).parquet(address), topic_name
        )


def load_subject(schema_versions: DataFrame, topic_name: str) -> Subject:
    """Load a snapshot of the subject ``<topic_name>-value`` from a table of registered schemas."""
    name = f"{topic_name}-value"
    subject_df = schema_versions.filter(F.col("subject_name") == name)
    return _build_subject(name, collect_small(subject_df, "schema versions"))


def _read_subject(uri: str, topic_name: str) -> Subject:
    name = f"{topic_name}-value"
    rows = pq.read_table(uri.replace("s3a://", "s3://"), partitioning=None).to_pylist()
    return _build_subject(name, [row for row in rows if row["subject_name"] == name])


def _build_subject(name: str, rows: Sequence[Mapping[str, Any]]) -> Subject:
    if not rows:
        raise LookupError(f"no schema is registered under {name}")
    versions = (
        SchemaVersion(
            row["schema_id"], row["version_no"], parse_record_fields(row["schema_json"])
        )
        for row in sorted(rows, key=lambda row: row["version_no"])
    )
    return Subject(name, tuple(versions))


def fetch_subject(url: str, topic_name: str) -> Subject:
    """Fetch the subject ``<topic_name>-value`` from the schema registry's REST API."""
    name = f"{topic_name}-value"
    endpoint = f"{url.rstrip('/')}/subjects/{quote(name, safe='')}/versions"
    entries = (
        _fetch_json(f"{endpoint}/{version}")
        for version in sorted(_fetch_json(endpoint))
    )
    versions = (
        SchemaVersion(e["id"], e["version"], parse_record_fields(e["schema"]))
        for e in entries
    )
    return Subject(name, tuple(versions))


def _fetch_json(url: str) -> Any:
    with urlopen(url, timeout=30) as response:
        return json.load(response)


def parse_record_fields(schema_json: str) -> tuple[Field, ...]:
    """Parse a flat Avro record schema. Fields must be primitives, alone or in a union with null."""
    return tuple(
        _parse_field(field_def) for field_def in json.loads(schema_json)["fields"]
    )


def _parse_field(field_def: dict) -> Field:
    is_union = isinstance(field_def["type"], list)
    branches = field_def["type"] if is_union else [field_def["type"]]
    types = [
        branch["type"] if isinstance(branch, dict) else branch for branch in branches
    ]
    non_null_types = [name for name in types if name != "null"]
    if (
        len(non_null_types) != 1
        or non_null_types[0] not in ARROW_TYPES
        or is_union != ("null" in types)
    ):
        raise ValueError(
            f"field {field_def['name']} has the unsupported type {field_def['type']}"
        )
    return Field(
        name=field_def["name"],
        kind=non_null_types[0],
        null_branch=types.index("null") if is_union else None,
        has_default="default" in field_def,
        default=field_def.get("default"),
    )
