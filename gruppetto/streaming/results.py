"""Result scrapes merged into the stored results as they arrive.

Every group (race, stage and category) is replaced whole by its latest
scrape.  A micro-batch first keeps, per group, the rows of its latest scrape
in the batch; these meet the stored rows of the same races, and per group
only the rows of the latest scrape time survive -- so a newer scrape replaces
a group, a scrape of the same time adds its rows, and an older scrape that
arrives late changes nothing.  Stored results are partitioned by race, and a
batch rewrites only the races it touched.  Relegated rows are stored too, so a
latest scrape made only of them still supersedes older rows; readers leave
them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from gruppetto.operators.results import GROUP, RACE, current_results
from gruppetto.streaming.merge import read_or_empty, replace_partitions

RESULT_COLUMNS = ["event_id", "event_year", "stage_id", "stage", "category", "rank",
                  "rank_num", "rider_id", "scraped_at"]
STORED_SCHEMA = StructType([StructField("stage_id", StringType()),
                            StructField("stage", IntegerType()),
                            StructField("category", StringType()),
                            StructField("rank", StringType()),
                            StructField("rank_num", IntegerType()),
                            StructField("rider_id", StringType()),
                            StructField("scraped_at", TimestampType()),
                            StructField("event_id", StringType()),
                            StructField("event_year", IntegerType())])


def merge_scrapes(batch: DataFrame, race_stages: DataFrame, out_root: str) -> None:
    """Merge one batch of raw result rows into the stored results."""
    spark = batch.sparkSession
    fresh = (current_results(batch, drop_relegated=False)
             .select(*GROUP, "rank", "rank_num", "rider_id", "scraped_at"))
    stored = read_or_empty(spark, out_root, STORED_SCHEMA)
    touched = fresh.select(*RACE).distinct()
    old = stored.join(touched, RACE, "left_semi").select(*fresh.columns)
    both = old.unionByName(fresh)
    latest = F.max("scraped_at").over(Window.partitionBy(*GROUP))
    current = (both.withColumn("_latest", latest)
               .where(F.col("scraped_at") == F.col("_latest")).drop("_latest")
               .dropDuplicates())
    numbered = current.join(race_stages.select("stage_id", "stage"), "stage_id", "left")
    replace_partitions(numbered.select(*RESULT_COLUMNS), out_root, RACE)


def results_upsert_stream(scrapes: DataFrame, race_stages: DataFrame, out_root: str,
                          checkpoint_location: str, available_now: bool = False) -> StreamingQuery:
    """Start the query; ``scrapes`` is a streaming read of result rows in the
    layout of ``stage_results``; ``race_stages`` is the (static) calendar."""
    writer = (scrapes.writeStream
              .foreachBatch(lambda batch, _id: merge_scrapes(batch, race_stages, out_root))
              .option("checkpointLocation", checkpoint_location))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_results(spark, out_root: str) -> DataFrame:
    """Stored current results without relegated rows."""
    stored = read_or_empty(spark, out_root, STORED_SCHEMA)
    return (stored.where(~F.coalesce(F.lower("rank").contains("relegated"), F.lit(False)))
            .select(*RESULT_COLUMNS))
