"""Key-value stores for online feature serving. Keys and values are opaque strings."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.operators.skew import lookup_join
from txfeatures.schemas import STORE_ENTRY_SCHEMA
from txfeatures.sinks.keyed import KeyedTable


class Store(Protocol):
    def apply(self, changes: DataFrame, label: str) -> None:
        """Upsert each ``store_key``, or delete it if its ``store_value`` is null.

        ``changes`` must have one row per key. The operation is idempotent.
        """

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add the ``store_value`` for each row's ``store_key``, or null if the key is missing."""


class TableStore:
    """A store backed by a keyed Parquet table, with support for full scans."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, STORE_ENTRY_SCHEMA, ["store_key"])

    def load(self, snapshot: DataFrame) -> None:
        """Initialize the store from a snapshot. This is a no-op if the store is already in use."""
        self._table.load(snapshot)

    def apply(self, changes: DataFrame, label: str) -> None:
        self._table.upsert(changes, label, deleted=F.col("store_value").isNull())

    def look_up(self, df: DataFrame) -> DataFrame:
        lookup_df = self._table.read(among=df.select("store_key").distinct())
        return lookup_join(df, lookup_df, ["store_key"])

    def read(self) -> DataFrame:
        return self._table.read()


class RedisStore:
    """A Redis store accessed from the executors, with one request per Arrow batch.

    ``connect`` must return a client that supports ``mset``, ``mget`` and ``delete``, decodes
    responses to strings and closes as a context manager. ``prefix`` is prepended to every key.
    """

    def __init__(self, connect: Callable[[], Any], prefix: str = ""):
        self._connect = connect
        self._prefix = prefix

    def apply(self, changes: DataFrame, label: str) -> None:
        connect = self._connect

        def write_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with connect() as client:
                for batch in batches:
                    entries = dict(zip(*batch.to_pydict().values()))
                    if upserts := {k: v for k, v in entries.items() if v is not None}:
                        client.mset(upserts)
                    if deleted_keys := entries.keys() - upserts.keys():
                        client.delete(*deleted_keys)
                    yield pa.record_batch({"sent": [len(entries)]})

        entries_df = changes.select(self._key(), "store_value")
        entries_df.mapInArrow(write_batches, "sent long").write.format("noop").mode(
            "append"
        ).save()

    def look_up(self, df: DataFrame) -> DataFrame:
        connect = self._connect

        def fetch_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with connect() as client:
                for keys in batches:
                    encoded_keys = keys.dictionary_encode()
                    values = client.mget(encoded_keys.dictionary.to_pylist())
                    yield pa.array(values, pa.string()).take(encoded_keys.indices)

        return df.withColumn(
            "store_value", F.arrow_udf(fetch_values, "string")(self._key())
        )

    def _key(self) -> Column:
        return F.concat(F.lit(self._prefix), F.col("store_key")).alias("store_key")


def open_store(spark: SparkSession, address: str) -> Store:
    """Open a Redis store for a ``redis://`` or ``rediss://`` URL, or a table store for a path."""
    if not address.startswith(("redis://", "rediss://")):
        return TableStore(spark, address)
    try:
        import redis
    except ImportError as error:
        raise ImportError(
            "a Redis store needs the redis package on every machine"
        ) from error
    return RedisStore(partial(redis.Redis.from_url, address, decode_responses=True))
