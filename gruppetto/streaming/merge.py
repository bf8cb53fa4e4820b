"""Replacing groups of a partitioned Parquet table from a micro-batch."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gruppetto.session import checkpoint_dir


def read_or_empty(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The stored table, or an empty one of ``schema`` before the first write."""
    try:
        return spark.read.schema(schema).parquet(root)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    """Null-safe equality of ``keys`` between two frames."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def replace_partitions(merged: DataFrame, root: str, partition_cols: Sequence[str]) -> None:
    """Write ``merged`` over the partitions it covers, leaving the others.

    ``merged`` usually reads the very partitions it replaces, so it is first
    materialised with ``checkpoint()`` in the shared checkpoint folder.  Rows of
    a partition are gathered before they are written: otherwise every task leaves
    a small file in every partition, which costs more than the rows themselves.
    """
    checkpoint_dir(merged.sparkSession)
    stable = merged.checkpoint(eager=True)
    (stable.repartition(*partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(root))
