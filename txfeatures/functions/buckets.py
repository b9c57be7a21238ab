"""Time buckets: minute-level partition paths in local time, formatted ``yyyy-MM-dd/HH/mm``."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from txfeatures.functions import clock

UNKNOWN = "unknown"
DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
BUCKET_PATTERN = DAY_PATTERN + "/[0-9]{2}/[0-9]{2}"

MAX_PUSHDOWN_DAYS = 16


def bucket_at(millis: Column, zone: str = clock.LOCAL_ZONE) -> Column:
    """Return a timestamp's bucket in ``zone``, or ``unknown`` outside the years 1 to 9999."""
    utc_offset = clock.zone_offset_millis(millis, zone)
    bucket = F.concat_ws(
        "/",
        clock.local_day(millis, utc_offset).cast("string"),
        F.lpad(clock.local_hour(millis, utc_offset).cast("string"), 2, "0"),
        F.lpad(clock.local_minute(millis, utc_offset).cast("string"), 2, "0"),
    )
    in_range = millis.between(
        clock.FIRST_MILLIS - utc_offset, clock.LAST_MILLIS - utc_offset
    )
    return F.when(in_range, bucket).otherwise(UNKNOWN)


def _extract_partition_path(path: Column, pattern: str, length: int) -> Column:
    suffix = F.substring_index(path, "/", -4)
    return F.when(
        suffix.rlike(f"^{pattern}/"), F.substring(suffix, 1, length)
    ).otherwise(UNKNOWN)


def bucket_of(path: Column) -> Column:
    """Extract the bucket from a file's three parent directories, or ``unknown`` if malformed.

    Segments are selected by position, so both are kept when the hour equals the minute.
    """
    return _extract_partition_path(path, BUCKET_PATTERN, len("yyyy-MM-dd/HH/mm"))


def folder_day_of(path: Column) -> Column:
    """Extract the date partition three levels above a file, or ``unknown`` if malformed."""
    return _extract_partition_path(
        path, DAY_PATTERN + "/[^/]*/[^/]*", len("yyyy-MM-dd")
    )


def build_day_prefilter(path: Column, days: Collection[str]) -> Column:
    """Build a cheap predicate that matches at least every file in the partitions for ``days``.

    Predicate pushdown lets Parquet skip whole row groups. With too many days the filter is not
    worth the cost, so it matches all files.
    """
    if UNKNOWN in days or len(days) > MAX_PUSHDOWN_DAYS:
        return F.lit(True)
    return reduce(or_, (path.contains(f"{day}/") for day in days), F.lit(False))


def bucket_start(bucket: Column, utc_offset: int = clock.LOCAL_OFFSET) -> Column:
    """Return a bucket's start in epoch milliseconds, or null if its date or time is invalid."""
    epoch_day = F.unix_date(F.substring(bucket, 1, 10).try_cast("date")).cast("long")
    hour = F.substring(bucket, 12, 2).try_cast("int")
    minute = F.substring(bucket, 15, 2).try_cast("int")
    local_millis = epoch_day * clock.DAY + hour * clock.HOUR + minute * clock.MINUTE
    return F.when(
        (hour < 24) & (minute < 60) & (local_millis >= clock.FIRST_MILLIS),
        local_millis - utc_offset,
    )


def build_mirror_path(path: Column, dataset: str, file_name: str) -> Column:
    """Replace the dataset and file name in a ``.../DATASET/bucket/FILE`` path.

    Returns null if the path has too few segments. Segments are replaced by position, so the same
    name elsewhere in the path is unaffected.
    """
    segments = F.split(path, "/")
    depth = F.size(segments)
    prefix = F.array_append(F.slice(segments, 1, depth - 5), dataset)
    suffix = F.array_append(F.slice(segments, -4, 3), file_name)
    return F.when(depth >= 5, F.array_join(F.concat(prefix, suffix), "/"))
