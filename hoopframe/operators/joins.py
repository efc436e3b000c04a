"""Joins that check their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.functions.columns import fail_when


def assert_unique(df: DataFrame, keys: list[str], what: str) -> DataFrame:
    """Fail the job when a key repeats in ``df``.

    The check is a window count per key: free of an extra shuffle when ``df``
    is already partitioned by ``keys`` (for example, the output of a
    ``groupBy`` on them).
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    message = F.concat(F.lit(f"{what}: repeated key "), F.concat_ws("|", *[F.col(k).cast("string") for k in keys]))
    return df.withColumn("_n", n).where(fail_when(F.col("_n") > 1, message)).drop("_n")


def join_one_to_one(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join that fails if either side repeats a key, matched or not."""
    return assert_unique(left, keys, "left side").join(assert_unique(right, keys, "right side"), keys, how)
