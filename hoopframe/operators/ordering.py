"""Distributed positions in a total order, without funnelling a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def positions(df: DataFrame, group: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Number rows from 1 per ``group`` in ``order`` with a global sort.

    A per-group window would put a whole group (say, a league's games) in
    one task. Instead the rows are range-partitioned and sorted by
    ``group + order`` across all tasks, tagged with their partition and index
    within it, and checkpointed to the shared folder so the tags are stable.
    A small table of counts per (group, partition) -- at most partitions plus
    groups rows, since each partition holds a contiguous key range -- gives
    each partition's offset within its group.
    """
    shared_dir(df.sparkSession)  # the checkpoint below needs it
    keys = [F.col(g) for g in group] + order
    tagged = (
        df.orderBy(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = tagged.join(offsets, [*group, "_pid"])
    return out.withColumn(name, F.col("_offset") + F.col("_idx") - F.col("_first") + 1).drop(
        "_pid", "_idx", "_first", "_offset"
    )
