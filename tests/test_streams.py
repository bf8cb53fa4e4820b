"""Streaming jobs: files arrive in steps, the query restarts from its stored
progress each time, and the final state equals the batch result."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from gruppetto.operators import results as res
from gruppetto.operators import usage
from gruppetto.sources import read_table
from gruppetto.streaming import results as results_stream
from gruppetto.streaming import usage as usage_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_usage_stream_counts_late_rows_once(spark, sf_small, scratch_dir):
    table = pq.read_table(os.path.join(sf_small, "site_events.parquet"))
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    later = pc.greater_equal(table["event_date"], "20260701")
    pq.write_table(table.filter(later), os.path.join(incoming, "part-1.parquet"))
    schema = spark.read.parquet(os.path.join(sf_small, "site_events.parquet")).schema

    def run():
        events = spark.readStream.schema(schema).parquet(incoming)
        usage_stream.daily_page_users_stream(
            events, os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "progress"),
            available_now=True).awaitTermination()

    run()
    # Earlier shards arrive late, together with a repeat of rows already counted.
    early = table.filter(pc.invert(later))
    pq.write_table(pa.concat_tables([early, table.filter(later).slice(0, 50)]),
                   os.path.join(incoming, "part-2.parquet"))
    run()
    run()  # a restart with nothing new changes nothing
    got = usage_stream.read_counts(spark, os.path.join(scratch_dir, "counts"))
    expected = usage.daily_page_users(usage.engagement_rows(read_table(spark, sf_small,
                                                                       "site_events")))
    assert _rows(got) == _rows(expected.select(*got.columns))


def test_results_stream_keeps_latest_scrape_of_each_group(spark, scratch_dir):
    incoming = os.path.join(scratch_dir, "scrapes")
    os.makedirs(incoming)
    schema = pa.schema([("stage_id", pa.string()), ("category", pa.string()),
                        ("rank", pa.string()), ("rider_id", pa.string()),
                        ("event_id", pa.string()), ("year", pa.int32()),
                        ("scraped_at", pa.timestamp("us", tz="UTC"))])
    # Made-up scrapes of one race, written as files that arrive in steps.
    t1 = dt.datetime(2026, 7, 1, 10, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2026, 7, 2, 10, tzinfo=dt.timezone.utc)
    s1, s2 = "race/r/2026/stage-1", "race/r/2026/stage-2"

    def write(name, rows):
        cols = list(zip(*rows))
        pq.write_table(pa.table([list(c) for c in cols], schema=schema),
                       os.path.join(incoming, name))

    # The newer scrape of stage 1 arrives first, the older one afterwards.
    write("a.parquet", [(s1, "stage", "1", "rider/x", "r", 2026, t2),
                        (s1, "stage", "2", "rider/y", "r", 2026, t2)])
    calendar = spark.createDataFrame([(s1, 1), (s2, 2)], "stage_id string, stage int")

    def run():
        results_stream.results_upsert_stream(
            spark.readStream.schema(spark.read.parquet(os.path.join(incoming, "a.parquet")).schema)
            .parquet(incoming), calendar, os.path.join(scratch_dir, "results"),
            os.path.join(scratch_dir, "progress"), available_now=True).awaitTermination()

    run()
    write("b.parquet", [(s1, "stage", "1", "rider/old", "r", 2026, t1),
                        (s1, "gc", "1", "rider/x", "r", 2026, t1),
                        (s2, "stage", "relegated", "rider/z", "r", 2026, t1),
                        (s2, "stage", "1", "rider/y", "r", 2026, t1)])
    run()
    write("c.parquet", [(s1, "stage", "3", "rider/w", "r", 2026, t2),
                        (s1, "stage", "1", "rider/x", "r", 2026, t2)])
    run()
    got = results_stream.read_results(spark, os.path.join(scratch_dir, "results"))
    all_rows = spark.read.parquet(incoming)
    expected = res.current_results(all_rows).join(calendar, "stage_id", "left").select(*got.columns)
    assert _rows(got) == _rows(expected)
    assert {r["rider_id"] for r in got.where("stage_id = '%s' AND category = 'stage'" % s1)
            .collect()} == {"rider/x", "rider/y", "rider/w"}
