"""Exact places within groups that may be very large.

``row_number()`` over a window sorts each group inside one task, so a single
very large group (a race holding a third of all entrants) would become one
task.  ``places_by_score`` gives the same numbers while bounding the rows any
one task sorts:

1. Rows are cut into cells ``(group, score, id bucket)``; a bucket is a range of
   consecutive ids sized so that a group holds about ``target_rows`` rows per
   bucket when its ids are spread evenly over their range (as sequence
   numbers and random ids are), so no cell is much larger than that.
2. A histogram counts the rows per cell.  It has one row per distinct score and
   bucket of a group, far fewer than the rows themselves, and a running sum
   over it, in the group's order (score descending, bucket ascending), gives
   the number of rows ranked before each cell.
3. Each row's place is that offset plus its ``row_number`` inside its cell.

Every step is an aggregate, a window over bounded partitions or an equi-join,
so the plan stays deterministic when tasks are recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gruppetto.session import materialize

# Rows an id bucket aims to hold: the most any single task sorts.
TARGET_BUCKET_ROWS = 1 << 20


def places_by_score(df: DataFrame, group_cols: list[str], score: str, id_col: str,
                    name: str = "rank", target_rows: int = TARGET_BUCKET_ROWS) -> DataFrame:
    """Add ``name``: 1-based place within ``group_cols`` by ``score`` descending, then
    ``id_col`` ascending; no shared places.

    Equal to ``row_number().over(partitionBy(group_cols).orderBy(score desc, id))``
    when ``id_col`` is unique within a group and neither column is null.

    Id buckets are contiguous id ranges whose width each group takes from its
    own id range and row count, so a group of n rows gets about
    n / ``target_rows`` buckets whether its ids are dense or spread thin.
    """
    stats = df.groupBy(*group_cols).agg(F.min(id_col).alias("_lo"), F.max(id_col).alias("_hi"),
                                        F.count(F.lit(1)).alias("_rows"))
    # Only groups above target_rows are cut.  There is at most one of them for every target_rows
    # rows, so they can be broadcast at any size and the rows need not move to meet them.
    large = F.broadcast(stats.where(F.col("_rows") > target_rows))
    buckets = F.ceil(F.col("_rows") / F.lit(target_rows))
    width = F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + 1) / buckets))
    bucket = F.floor((F.col(id_col) - F.col("_lo")) / width).cast("long")
    cells = (df.join(large, group_cols, "left")
             .withColumn("_bucket", F.coalesce(bucket, F.when(F.col(id_col).isNotNull(), F.lit(0))))
             .drop("_lo", "_hi", "_rows"))
    cell_keys = [*group_cols, score, "_bucket"]
    histogram = cells.groupBy(*cell_keys).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*group_cols)
              .orderBy(F.col(score).desc(), F.col("_bucket").asc())
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = histogram.select(*cell_keys,
                               F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*cell_keys).orderBy(F.col(id_col).asc())
    placed = cells.join(offsets, cell_keys, "inner")
    return (placed.withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("int"))
            .select(*df.columns, name))


def ordered_positions(df: DataFrame, group_cols: list[str], cell_cols: list[str],
                      cell_order: list[Column], row_order: list[Column],
                      name: str = "position") -> DataFrame:
    """Add ``name``: 1-based position within ``group_cols`` by ``cell_order``,
    then ``row_order``.

    The same scheme as ``places_by_score`` with caller-chosen cells: rows are
    cut into cells by ``cell_cols`` (sorted within the group by ``cell_order``,
    which must order the cells totally), a histogram of rows per cell gives each
    cell's offset, and ``row_number`` by ``row_order`` runs within one cell.  A
    task therefore sorts one cell, never a whole group.
    """
    keys = [*group_cols, *cell_cols]
    histogram = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*group_cols).orderBy(*cell_order)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = histogram.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                               F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # Cells may have null keys (a stage missing from the calendar), so they
    # are matched null-safely.
    match = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    joined = df.join(offsets, match, "inner").select(*df.columns, "_offset")
    within = Window.partitionBy(*keys).orderBy(*row_order)
    return (joined.withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("int"))
            .select(*df.columns, name))


def places_overall(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based place among all rows by ``order``, which must tell all rows apart.

    Rows are stored in parts that follow one another in this order.  A row's place is its
    place within its part plus the rows of all parts before; only the parts' sizes
    are brought together.
    """
    parts = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return parts.join(F.broadcast(offsets), "_part").select(*df.columns, (F.col("_offset") + within).cast("int").alias(name))
