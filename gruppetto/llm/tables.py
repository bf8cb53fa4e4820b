"""Small helpers for joins of very different sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of values that every executor can hold; as a hash table they take a few times as much.
BROADCAST_BYTES = 48 << 20


def _bytes_of(value: Column, kind: T.DataType) -> Column:
    """About how many bytes a value takes in memory; null ones none beyond their place."""
    if isinstance(kind, T.StringType | T.BinaryType):
        return F.lit(16) + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, T.StructType):
        return sum((_bytes_of(value[field.name], field.dataType) for field in kind), F.lit(8))
    if isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, T.NumericType | T.BooleanType):
            return F.lit(16) + 8 * F.coalesce(F.array_size(value), F.lit(0))
        return F.coalesce(F.aggregate(value, F.lit(16), lambda total, one: total + _bytes_of(one, kind.elementType)), F.lit(16))
    return F.lit(8)


def broadcast_if_small(df: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint if its values take at most ``most`` bytes; a larger one
    is left to Spark, which shuffles both sides.  ``df`` is read to measure it, so it should
    be a stored table."""
    size = df.agg(F.sum(sum((_bytes_of(df[field.name], field.dataType) for field in df.schema), F.lit(8)).cast("bigint"))).first()[0]
    return F.broadcast(df) if (size or 0) <= most else df
