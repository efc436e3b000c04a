"""Access to the source tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One source table, stored as ``<base>/<name>.parquet``.

    Column pruning and filters reach the Parquet scan through Catalyst.
    """
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
