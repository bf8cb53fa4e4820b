"""Daily distinct users per page, kept current from a stream of site events.

The stream removes repeated (day, event name, page, user) quadruples with
streaming de-duplication and counts users per group in streaming state; each
micro-batch emits the groups whose count changed (update mode).  A group's
day is its shard's day, so a late row updates the day it was stored under,
however late it arrives.  Results are stored partitioned by date; a batch
rewrites only the dates it touched, replacing the changed groups whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from gruppetto.functions import shard_to_date
from gruppetto.operators import usage
from gruppetto.streaming.merge import read_or_empty, replace_partitions, same_keys

KEYS = ["date", "event_name", "page"]
RESULT_SCHEMA = StructType([StructField("event_name", StringType()),
                            StructField("page", StringType()),
                            StructField("user_count", LongType()),
                            StructField("date", DateType())])


def daily_page_user_counts(events: DataFrame) -> DataFrame:
    """Streaming distinct-user counts per date, event name and page."""
    rows = usage.engagement_rows(events)
    pairs = (rows.select(shard_to_date("event_date").alias("date"), "event_name",
                         usage.url_path_and_query("page_location").alias("page"),
                         "user_pseudo_id")
             .dropDuplicates(["date", "event_name", "page", "user_pseudo_id"]))
    return pairs.groupBy(*KEYS).agg(F.count("user_pseudo_id").alias("user_count"))


def merge_counts(updated: DataFrame, out_root: str) -> None:
    """Replace the updated groups in the stored counts.

    The batch is kept while it is merged, as each read would count again."""
    updated = updated.persist()
    spark = updated.sparkSession
    stored = read_or_empty(spark, out_root, RESULT_SCHEMA)
    touched = updated.select("date").distinct()
    kept = (stored.join(touched, stored["date"].eqNullSafe(touched["date"]), "left_semi")
            .join(updated, same_keys(stored, updated, KEYS), "left_anti"))
    merged = kept.unionByName(updated.select(*RESULT_SCHEMA.fieldNames()))
    replace_partitions(merged, out_root, ["date"])
    updated.unpersist()


def daily_page_users_stream(events: DataFrame, out_root: str, checkpoint_location: str,
                            available_now: bool = False) -> StreamingQuery:
    """Start the query; ``events`` is a streaming read of the site events."""
    counts = daily_page_user_counts(events)
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda batch, _id: merge_counts(batch, out_root))
              .option("checkpointLocation", checkpoint_location))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_counts(spark, out_root: str) -> DataFrame:
    return read_or_empty(spark, out_root, RESULT_SCHEMA).select("date", *KEYS[1:], "user_count")
