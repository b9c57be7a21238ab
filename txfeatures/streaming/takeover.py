"""Resume from a consumer group's committed offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.operators.bounded import collect_small
from txfeatures.sources.topics import PartitionOffsets


def get_committed_offsets(
    consumer_offsets: DataFrame, group_name: str
) -> PartitionOffsets:
    """Return the group's next offset to read for each partition with a committed offset.

    Any job can start streaming the topic from these offsets. From its first batch on, the job
    tracks progress in its own checkpoint; the group's offsets are not modified.
    """
    group_offsets = consumer_offsets.filter(F.col("group_name") == group_name)
    return dict(
        collect_small(group_offsets.select("partition_id", "next_offset"), "partitions")
    )
