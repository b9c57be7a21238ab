"""Topics backed by Kafka or by a directory of Parquet files with the same record schema."""

import json
from collections.abc import Mapping
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures import fs
from txfeatures.schemas import RECORD_SCHEMA
from txfeatures.sinks.commits import CommitLog
from txfeatures.sources.tables import read_parquet_recursive, stream_parquet

# Maps the columns of Spark's Kafka source to this project's column names.
KAFKA_COLUMNS = {
    "key": "record_key",
    "value": "record_value",
    "topic": "topic_name",
    "partition": "partition_id",
    "offset": "record_offset",
    "timestamp": "record_ts",
}

# The Kafka connector's sentinel for a partition's earliest offset.
_EARLIEST = -2

# Starting offset by partition. Unlisted partitions are read from their earliest offset.
PartitionOffsets = Mapping[int, int]


class Topic(Protocol):
    def stream(self, offsets: PartitionOffsets | None = None) -> DataFrame:
        """Stream records from the consumer's checkpoint, or from ``offsets`` if it has none."""

    def read(self, offsets: PartitionOffsets | None = None) -> DataFrame:
        """Read the topic's current records as a batch, starting at ``offsets``."""

    def append(self, records: DataFrame, label: str) -> None:
        """Publish one batch of ``record_key`` and ``record_value``."""


def is_at_or_after_offset(offsets: PartitionOffsets) -> Column:
    """Return whether a record is at or after its partition's starting offset (true if unlisted)."""
    offset_map = F.map_from_arrays(
        F.lit(list(offsets)).cast("array<int>"),
        F.lit(list(offsets.values())).cast("array<long>"),
    )
    start_offset = F.try_element_at(offset_map, "partition_id")
    return F.coalesce(F.col("record_offset") >= start_offset, F.lit(True))


def filter_from_offsets(
    records: DataFrame, offsets: PartitionOffsets | None
) -> DataFrame:
    if not offsets:
        return records
    # This coarser predicate is pushed down to Parquet to skip old, already consumed files.
    has_offset = F.col("partition_id").isin(list(offsets))
    pushdown_filter = ~has_offset | (F.col("record_offset") >= min(offsets.values()))
    return records.filter(pushdown_filter & is_at_or_after_offset(offsets))


def partition_for_key(partitions: int) -> Column:
    """Return the key's CRC-32 modulo ``partitions``, matching librdkafka's partitioner."""
    return (F.zeroifnull(F.crc32("record_key")) % partitions).cast("int")


class FolderTopic:
    """A file-backed topic. Appends are idempotent per batch label."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        partitions: int = 4,
        max_files: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.name = name
        self.partitions = partitions
        self.max_files = max_files
        self._commits = CommitLog(spark, path, RECORD_SCHEMA)

    def stream(self, offsets: PartitionOffsets | None = None) -> DataFrame:
        self._create()
        return filter_from_offsets(
            stream_parquet(self.spark, self.path, RECORD_SCHEMA, self.max_files),
            offsets,
        )

    def read(self, offsets: PartitionOffsets | None = None) -> DataFrame:
        self._create()
        return filter_from_offsets(
            read_parquet_recursive(self.spark, self.path, RECORD_SCHEMA), offsets
        )

    def append(self, records: DataFrame, label: str) -> None:
        """Append records partitioned by key, with unique offsets that increase across batches.

        Offsets have gaps, because contiguous offsets would require a single task per partition. A
        producer may supply its own ``record_offset`` and ``record_ts``.
        """
        metadata = {
            "topic_name": F.lit(self.name),
            "partition_id": partition_for_key(self.partitions),
            "record_offset": F.monotonically_increasing_id()
            + self._end_offset(before=label),
            "record_ts": F.current_timestamp(),
        }
        missing_cols = {
            name: col for name, col in metadata.items() if name not in records.columns
        }
        self._commits.append(
            records.withColumns(missing_cols).select(*RECORD_SCHEMA.names), label
        )

    def _end_offset(self, before: str) -> int:
        for commit in self._commits.newest_first(before):
            (max_offset,) = (
                self._commits.read([commit]).agg(F.max("record_offset")).first()
            )
            if max_offset is not None:
                return max_offset + 1
        return 0

    def _create(self) -> None:
        if not fs.exists(self.spark, self.path):
            fs.make_dirs(self.spark, self.path)


class KafkaTopic:
    """A Kafka topic accessed through the ``spark-sql-kafka`` connector, configured by ``options``.

    The producer is idempotent, but a retried micro-batch is published again. Set ``partitions`` to
    the topic's partition count to use ``partition_for_key`` instead of Java's default partitioner.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
        partitions: int = 0,
    ):
        self.spark = spark
        self.partitions = partitions
        common_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }
        self.read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            **common_options,
        }
        self.write_options = {
            "topic": name,
            "kafka.enable.idempotence": "true",
            **common_options,
        }

    def stream(self, offsets: PartitionOffsets | None = None) -> DataFrame:
        return from_kafka(
            self.spark.readStream.load(format="kafka", **self.seeking(offsets))
        )

    def read(self, offsets: PartitionOffsets | None = None) -> DataFrame:
        return from_kafka(self.spark.read.load(format="kafka", **self.seeking(offsets)))

    def seeking(self, offsets: PartitionOffsets | None) -> dict[str, str]:
        """Build options to read from ``offsets``. The connector needs every partition listed."""
        if not offsets:
            return self.read_options
        if not self.partitions:
            raise ValueError(
                "starting at saved positions needs the topic's number of partitions"
            )
        all_offsets = {p: offsets.get(p, _EARLIEST) for p in range(self.partitions)}
        offsets_json = json.dumps({self.read_options["subscribe"]: all_offsets})
        return {**self.read_options, "startingOffsets": offsets_json}

    def append(self, records: DataFrame, label: str) -> None:
        to_kafka(records, self.partitions).write.save(
            format="kafka", **self.write_options
        )


def from_kafka(messages: DataFrame) -> DataFrame:
    return messages.withColumnsRenamed(KAFKA_COLUMNS).select(*RECORD_SCHEMA.names)


def to_kafka(records: DataFrame, partitions: int = 0) -> DataFrame:
    columns = [F.col("record_key").alias("key"), F.col("record_value").alias("value")]
    if partitions:
        columns.append(partition_for_key(partitions).alias("partition"))
    return records.select(*columns)


def open_topic(spark: SparkSession, address: str, name: str) -> Topic:
    """Open the topic at ``kafka://host:port[/topic][?option=value]`` or ``path[?max_files=n]``.

    ``name`` is the topic name unless the address overrides it. The ``partitions`` option is passed
    to ``KafkaTopic`` and all others to the connector. ``max_files`` limits files per micro-batch.
    """
    url = urlsplit(address)
    if url.scheme == "kafka":
        options = dict(parse_qsl(url.query))
        partitions = int(options.pop("partitions", 0))
        return KafkaTopic(
            spark, url.netloc, url.path.strip("/") or name, options, partitions
        )
    path, _, max_files = address.partition("?max_files=")
    return FolderTopic(
        spark, path, name, max_files=int(max_files) if max_files else None
    )
