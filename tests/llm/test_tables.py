"""The measured size decides on a broadcast."""

import pytest

from gruppetto.llm.tables import broadcast_if_small


@pytest.mark.parametrize("kind, value, size", [
    ("id long, n int", (1, 2), 24), ("s string", ("four",), 28), ("s string", (None,), 24), ("a array<long>", ([1, 2, 3],), 48),
    ("a array<struct<b: int, e: int>>", ([(1, 2), (3, 4)],), 72), ("a array<string>", (["ab"],), 42), ("a array<string>", (None,), 24)])
def test_large_tables_are_not_broadcast(spark, kind, value, size):
    df = spark.createDataFrame([value] * 3, kind)
    assert "broadcast" in broadcast_if_small(df, 3 * size)._jdf.queryExecution().toString()
    assert "broadcast" not in broadcast_if_small(df, 3 * size - 1)._jdf.queryExecution().toString()
    assert "broadcast" in broadcast_if_small(df.limit(0), 0)._jdf.queryExecution().toString()
