"""Ordered scans within a key without putting the whole key in one task.

Gaps, resolutions and runs need each row's predecessor, or a running count,
in time order within a zone. A window partitioned by zone alone would send
all of a zone's rows to one task, however large the zone. These helpers scan
in two levels instead: rows are ordered within (key, UTC day) buckets, and
only one summary row per bucket (its last instant, its count) goes through a
window over the key's days, which holds one row per day with data. The two
levels meet again through a join on (key, day), a key with many values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltcast.functions.time import MICROS_PER_DAY


def _day(t: str) -> Column:
    return F.floor(F.unix_micros(F.col(t)) / MICROS_PER_DAY)


def with_previous(df: DataFrame, key: str, t: str, out: str = "prev") -> DataFrame:
    """Add ``out``: the previous row's ``t`` within ``key`` in time order (NULL for the first row).

    Rows must be distinct in (key, t).
    """
    bucketed = df.withColumn("_day", _day(t))
    local = bucketed.withColumn("_prev_local", F.lag(t).over(Window.partitionBy(key, "_day").orderBy(t)))
    last = bucketed.groupBy(key, "_day").agg(F.max(t).alias("_last"))
    carried = last.withColumn(
        "_prev_day_last", F.lag("_last").over(Window.partitionBy(key).orderBy("_day"))
    ).drop("_last")
    return (
        local.join(carried, [key, "_day"])
        .withColumn(out, F.coalesce(F.col("_prev_local"), F.col("_prev_day_last")))
        .drop("_day", "_prev_local", "_prev_day_last")
    )


def running_sum(df: DataFrame, key: str, t: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows of ``key`` up to and including this one, in ``t`` order."""
    bucketed = df.withColumn("_day", _day(t))
    upto = Window.partitionBy(key, "_day").orderBy(t).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = bucketed.withColumn("_local", F.sum(value).over(upto))
    totals = bucketed.groupBy(key, "_day").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_before", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total")
    return (
        local.join(offsets, [key, "_day"])
        .withColumn(out, F.col("_before") + F.col("_local"))
        .drop("_day", "_local", "_before")
    )
