"""Race-partitioned outputs and reading one race back.

Job outputs are Parquet (or CSV) datasets partitioned by race,
``<root>/event_id=<e>/event_year=<y>/``.  A run replaces exactly the races it
processed and leaves every other race alone:

* Spark's dynamic partition overwrite replaces the races that occur in the
  output, all in one job;
* with an explicit list of processed races, the output is computed to its end
  first, and processed races that came out empty are cleared last.

All replacing is done by Spark's own overwrite of the partitions concerned.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gruppetto.session import materialize

RACE_KEY = ["event_id", "event_year"]
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Characters Spark escapes as %XX in partition directory names.
_ESCAPED = set('"#%\'*/:=?\\{[]^') | {chr(c) for c in range(1, 32)} | {chr(127)}


def escape_partition_value(value) -> str:
    """Directory spelling of a partition value, as Spark writes it."""
    if value is None:
        return DEFAULT_PARTITION
    text = str(value)
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in text)


def partition_path(root: str, keys: Sequence[str], values: Sequence) -> str:
    parts = [f"{k}={escape_partition_value(v)}" for k, v in zip(keys, values)]
    return "/".join([root.rstrip("/"), *parts])


def gathered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the same ``keys`` in few tasks: a small group is written as one file instead of one from
    every task, and a very large one is still shared out over several tasks."""
    return df.hint("rebalance", *[F.col(k) for k in keys])


def _of_races(df: DataFrame, races: set[tuple], keys: list[str]) -> DataFrame:
    kinds = StructType([df.schema[k] for k in keys])
    wanted = df.sparkSession.createDataFrame(sorted(races, key=str), kinds)
    return df.join(wanted, keys, "left_semi").select(df.columns)


def write_by_race(df: DataFrame, root: str, races: Iterable[tuple] | None = None,
                  fmt: str = "parquet", keys: Sequence[str] = RACE_KEY,
                  order_by: Sequence | None = None, computed: bool = False) -> None:
    """Write ``df`` below ``root`` partitioned by race, replacing only the races
    processed.

    ``races`` lists the processed races as ``(event_id, event_year)`` tuples;
    rows of other races are not written.  A processed race without rows ends
    up empty.  Without ``races``, the races present in ``df`` are replaced.
    ``order_by`` sorts the rows of each race (stages by number, rankings by
    stage and place) for exports read in order: rows are range-partitioned on
    race and sort key, so a very large race is cut into several sorted part
    files in order rather than written by one task.  ``computed`` rows, such as those
    of ``materialize``, are read from elsewhere and not stored once more before they are written.
    """
    keys = list(keys)
    spark = df.sparkSession
    if races is not None:
        races = {tuple(r) for r in races}
        if not computed:  # stored before anything is replaced: a job that fails leaves the old rows
            df = materialize(_of_races(df, races, keys))
        found = {tuple(r) for r in df.select(*keys).distinct().collect()}
        written = {race for race in found if race in races and None not in race}
        if written != found:  # mostly there are no other rows, and leaving them out would move all rows once more
            df = _of_races(df, races, keys)
    ordered = gathered(df, keys)
    if order_by:
        ordered = (df.repartitionByRange(*keys, *order_by)
                   .sortWithinPartitions(*keys, *order_by))
    (ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).format(fmt).save(root))
    if races is not None:
        data_schema = StructType([f for f in df.schema.fields if f.name not in keys])
        for race in races - written:
            (spark.createDataFrame([], data_schema).write.mode("overwrite").format(fmt)
             .save(partition_path(root, keys, race)))


def read_by_race(spark: SparkSession, root: str, schema: StructType, race: tuple,
                 fmt: str = "parquet", keys: Sequence[str] = RACE_KEY) -> DataFrame:
    """Rows of one race from a race-partitioned dataset; empty and typed when
    the dataset or the race is missing.  Only the race's own folder is listed and read."""
    return read_stored(spark, root, schema, fmt, partition_path(root, keys, race))


def read_stored(spark: SparkSession, root: str, schema: StructType | str, fmt: str = "parquet",
                part: str | None = None) -> DataFrame:
    """A partitioned dataset, or only its folder ``part``, with the columns of ``schema``; empty if it was never written."""
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    try:
        df = spark.read.schema(schema).format(fmt).option("basePath", root).load(part or root)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        # Spark doesn't look into the rows of a new frame; with no rows by its plan, joins with it cost nothing.
        return spark.createDataFrame([], schema).limit(0)
    return df.select(*schema.fieldNames())


def write_changed(df: DataFrame, root: str, keys: Sequence[str] = RACE_KEY, compare: Sequence[str] | None = None) -> int:
    """Write those groups of ``df`` by ``keys`` whose rows differ from the stored ones, each replaced
    whole, and return how many there were.  All other stored groups stay untouched.

    Only the columns ``compare`` count (all, if not given); neither the order of rows nor
    repeated rows make a difference.
    """
    keys, df = list(keys), materialize(df)
    compare = [c for c in compare or df.columns if c not in keys]

    def digests(rows: DataFrame) -> DataFrame:
        marks = [F.sum(F.xxhash64(F.lit(salt), *compare).cast("decimal(38,0)")).alias(f"_mark{salt}") for salt in (1, 2)]
        return rows.select(*keys, *compare).distinct().groupBy(*keys).agg(F.count("*").alias("_n"), *marks)

    same = digests(df).join(digests(read_stored(df.sparkSession, root, df.schema)), [*keys, "_n", "_mark1", "_mark2"], "left_semi")
    changed = df.join(materialize(same.select(*keys)), keys, "left_anti").select(df.columns)
    n = changed.select(*keys).distinct().count()
    if n:
        (gathered(changed, keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*keys).parquet(root))
    return n


def write_event_shards(events: DataFrame, root: str) -> None:
    """Store site events partitioned by their daily shard (``event_date``),
    replacing the shards present; a shard-range read of this layout then
    prunes whole folders instead of filtering rows."""
    (events.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(root))


def read_event_shards(spark: SparkSession, root: str) -> DataFrame:
    """Site events stored by ``write_event_shards``, with ``event_date`` as the
    ``yyyyMMdd`` text it was written from (partition discovery reads it as a
    number).  Filters on ``event_date`` still prune shard folders."""
    stored = spark.read.option("basePath", root).parquet(root)
    return stored.withColumn("event_date", F.col("event_date").cast("string"))
