"""As-of lookup against validity intervals that may overlap.

Joining points to intervals by key and filtering on time produces a cross product per key. Instead,
each key's interval endpoints are numbered in time order, and each interval is decomposed into a
few aligned power-of-two buckets (the ``cell`` column), as in a segment tree. Each bucket keeps
only its minimum entry, and a point probes the one bucket that contains it at each level.
The work per point and per interval is logarithmic in the key's number of intervals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    length,
    lit,
    sequence,
    unix_micros,
)

from tallyloom.operators.joins import LookupTable
from tallyloom.operators.ordered import OrderedGroups, running_sum

_MAX_LONG = 2**63 - 1


def _explode_levels(max_size: Column) -> Column:
    """Generate one row for each level where ``2 ** level`` is at most ``max_size``."""
    return explode(sequence(lit(0), length(F.bin(max_size)) - 1))


def _bucket_index(position: Column) -> Column:
    return call_function("shiftright", position, col("level"))


def find_best_active_entry(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the smallest active ``entry`` for each ``point``, across all of the point's keys.

    ``points`` has ``(key, at, point)``. ``intervals`` has ``(key, valid_from, valid_to, entry)``
    with distinct entries; the start is inclusive, the end exclusive, and a null bound is unbounded.
    Returns ``(point, entry)``, omitting points with no active entry.
    """
    start = coalesce(unix_micros("valid_from"), lit(-_MAX_LONG))
    end = coalesce(unix_micros("valid_to"), lit(_MAX_LONG))
    endpoints = intervals.filter(start < end).select(
        "key",
        explode(array(start, end)).alias("time"),
        lit(False).alias("is_point"),
        "entry",
    )
    probes = points.select(
        "key", unix_micros("at").alias("time"), lit(True).alias("is_point"), "point"
    )
    timeline = OrderedGroups(
        endpoints.unionByName(probes, allowMissingColumns=True),
        ["key"],
        ["time", "is_point"],
    )
    is_endpoint = (~col("is_point")).cast("long")
    with_counts = timeline.before(timeline.rows, ends_before=running_sum(is_endpoint))
    numbered = with_counts.withColumn("number", col("ends_before") + is_endpoint)

    ranges = (
        numbered.filter(~col("is_point"))
        .groupBy("key", "entry")
        .agg(F.min("number").alias("low"), F.max("number").alias("high"))
    )
    first_full_bucket = _bucket_index(col("low") - 1) + 1
    last_full_bucket = _bucket_index(col("high")) - 1
    buckets = (
        ranges.withColumn("level", _explode_levels(col("high") - col("low")))
        .filter(first_full_bucket <= last_full_bucket)
        .withColumn("cell", explode(array(first_full_bucket, last_full_bucket)))
        .groupBy("key", "level", "cell")
        .agg(F.min("entry").alias("entry"))
    )
    point_buckets = (
        numbered.filter(col("is_point"))
        .withColumn("level", _explode_levels(col("number")))
        .select("point", "key", "level", _bucket_index(col("number")).alias("cell"))
    )
    matches = LookupTable(buckets, ["key", "level", "cell"]).join(
        point_buckets, ["point"]
    )
    return matches.groupBy("point").agg(F.min("entry").alias("entry"))
