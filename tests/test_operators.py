"""Building blocks checked against brute-force versions on rows built here."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from gruppetto.functions import (
    plain_number_text,
    rank_number,
    text_to_double,
    trim_all,
    url_path_and_query,
)
from gruppetto.operators import form, usage
from gruppetto.operators.ranking import places_by_score
from gruppetto.sources import read_table
from gruppetto.sources.sinks import escape_partition_value, write_by_race


def test_places_by_score_equals_row_number(spark):
    rng = random.Random(7)
    rows = []
    for group in ["big", "small", "single"]:
        n = {"big": 3000, "small": 40, "single": 1}[group]
        ids = rng.sample(range(10_000_000), n)
        for i in ids:
            rows.append((group, i, rng.choice([0, 0, 0, 5, 12, 30, 31])))
    df = spark.createDataFrame(rows, "g string, id bigint, score bigint")
    expected = df.withColumn("rank", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("score").desc(), F.col("id").asc())))
    for target in (1 << 20, 1000, 7):
        got = places_by_score(df, ["g"], "score", "id", "rank", target_rows=target)
        assert got.exceptAll(expected).count() == 0
        assert expected.exceptAll(got.select(*expected.columns)).count() == 0


def test_text_helpers(spark):
    rows = [(" 12 ", "39.0", "https://h.example/game/welcome?ref=com#top", 730.0),
            ("\t7.0 ", "-", "h.example/x", 1e-5),
            ("DNF", "NaN", "https://h.example", 12.5),
            (None, "-12.5", None, None)]
    df = spark.createDataFrame(rows, "r string, v string, u string, d double")
    out = df.select(rank_number("r").alias("r"), text_to_double("v").alias("v"),
                    url_path_and_query("u").alias("u"), plain_number_text("d").alias("d"),
                    trim_all("r").alias("t")).collect()
    assert [x["r"] for x in out] == [12, 7, None, None]
    assert [x["v"] for x in out] == [39.0, None, None, -12.5]
    assert [x["u"] for x in out] == ["/game/welcome?ref=com", None, "", None]
    assert [x["d"] for x in out] == ["730", "0.00001", "12.5", None]
    assert [x["t"] for x in out] == ["12", "7.0", "DNF", None]


def test_form_features_by_hand(spark):
    anchors = spark.createDataFrame([("r", 2026, "a", dt.date(2026, 3, 1)),
                                     ("r", 2026, "nobody", dt.date(2026, 3, 1))],
                                    "event_id string, event_year int, rider_id string, anchor_date date")
    history = spark.createDataFrame([
        ("a", dt.date(2026, 2, 1), 10.0, 1.0, True, 150.0, 1000.0),    # season, gc, sprint
        ("a", dt.date(2026, 2, 1), 10.0, 1.0, True, 150.0, 1000.0),    # identical: once
        ("a", dt.date(2025, 3, 1), 20.0, 2.0, True, 90.0, 100.0),      # exactly a year: 0.75
        ("a", dt.date(2024, 1, 5), 40.0, None, False, 120.0, 1400.0),  # sprint, 0.5
        ("a", dt.date(2026, 3, 2), 99.0, 9.0, True, 150.0, 100.0),     # after the start
        ("a", None, 99.0, 9.0, True, 150.0, 100.0),                    # undated
        ("a", dt.date(2022, 3, 2), None, 5.0, True, 150.0, 100.0),     # older than 3 years
    ], "rider_id string, date date, pcs_points double, uci_points double, is_gc boolean, "
       "distance_km double, vertical_m double")
    got = {r["rider_id"]: r.asDict() for r in form.form_features(anchors, history).collect()}
    a = got["a"]
    assert a["uci_points"] == 1.0
    assert a["pcs_points_season"] == 10.0 and a["pcs_points_last_60d"] == 10.0
    assert a["pcs_gc_points"] == 10.0 + 0.75 * 20.0
    assert a["pcs_gc_points_season"] == 30.0
    assert a["pcs_sprint_points"] == 10.0 + 0.5 * 40.0
    assert a["pcs_sprint_points_season"] == 10.0
    assert all(v == 0.0 for k, v in got["nobody"].items() if k in form.FEATURES)


def test_approx_users_close_and_exact_for_small_groups(spark):
    rows = [("20260601", "page_view", f"u{i}",
             [("page_location", ("https://h.example/big", None, None))]) for i in range(20000)]
    rows += [("20260601", "page_view", f"v{i % 60}",
              [("page_location", ("https://h.example/small", None, None))]) for i in range(500)]
    schema = ("event_date string, event_name string, user_pseudo_id string, "
              "event_params array<struct<key:string,value:struct<string_value:string,"
              "int_value:bigint,double_value:double>>>")
    events = (spark.createDataFrame(rows, schema)
              .withColumn("event_timestamp", F.lit(1780000000000000))
              .withColumn("device", F.struct(*[F.lit(None).cast("string").alias(f)
                                                for f in usage.DEVICE_FIELDS]))
              .withColumn("geo", F.struct(*[F.lit(None).cast("string").alias(f)
                                             for f in usage.GEO_FIELDS])))
    eng = usage.engagement_rows(events)
    exact = {r["page"]: r["user_count"] for r in usage.daily_page_users(eng).collect()}
    approx = {r["page"]: r["approx_users"] for r in usage.approx_daily_page_users(eng).collect()}
    assert exact == {"/big": 20000, "/small": 60}
    assert approx["/small"] == 60.0
    assert abs(approx["/big"] - 20000) <= 0.05 * 20000


def test_write_by_race_replaces_clears_and_keeps(spark, scratch_dir):
    out = os.path.join(scratch_dir, "calendar")
    first = spark.createDataFrame([("a", 2025, "s1"), ("a", 2025, "s2"), ("b", 2025, "s1"),
                                   ("c", 2026, "s1")],
                                  "event_id string, event_year int, stage_id string")
    write_by_race(first, out)
    second = spark.createDataFrame([("a", 2025, "s9"), ("c", 2026, "stray")],
                                   "event_id string, event_year int, stage_id string")
    write_by_race(second, out, races=[("a", 2025), ("b", 2025)])
    stored = sorted(tuple(r) for r in spark.read.parquet(out)
                    .select("event_id", "event_year", "stage_id").collect())
    assert stored == [("a", 2025, "s9"), ("c", 2026, "s1")]
    write_by_race(spark.createDataFrame([("c", 2026, "s2")],
                                        "event_id string, event_year int, stage_id string"), out)
    stored = sorted(tuple(r) for r in spark.read.parquet(out)
                    .select("event_id", "event_year", "stage_id").collect())
    assert stored == [("a", 2025, "s9"), ("c", 2026, "s2")]
    assert escape_partition_value("a/b:c") == "a%2Fb%3Ac"


def test_odd_tables_keep_whole_results(spark, odd_dir):
    entries = read_table(spark, odd_dir, "team_entries")
    from gruppetto.operators import selections
    quarantined = selections.submission_quarantine(entries)
    picks = selections.exploded_picks(entries)
    usable_ids = entries.where(F.size("rider_ids") == F.size("rider_names")).select("id").distinct()
    assert picks.select("id").distinct().count() == usable_ids.count()
    bad = entries.where(F.size("rider_ids") != F.size("rider_names")).select("id").distinct()
    assert quarantined.where("reason = 'array_length'").select("id").distinct().count() == bad.count()


def test_store_changed_groups_replaces_only_changed(spark, scratch_dir):
    from gruppetto.operators.results import store_changed_groups
    out = os.path.join(scratch_dir, "groups")
    t1, t2 = dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 2)
    schema = ("stage_id string, category string, rank string, rider_id string, event_id string, "
              "year int, scraped_at timestamp")
    first = spark.createDataFrame([("s1", "stage", "1", "x", "r", 2026, t1),
                                   ("s1", "gc", "1", "x", "r", 2026, t1)], schema)
    store_changed_groups(first, out)
    # The stage group is scraped again with a correction; gc again unchanged.
    second = first.unionByName(spark.createDataFrame(
        [("s1", "stage", "1", "y", "r", 2026, t2), ("s1", "gc", "1", "x", "r", 2026, t2)], schema))
    store_changed_groups(second, out)
    stored = sorted((r["category"], r["rider_id"], r["scraped_at"])
                    for r in spark.read.parquet(out).collect())
    assert stored == [("gc", "x", t1), ("stage", "y", t2)]


def test_ordered_positions_equals_row_number_with_null_cells(spark):
    from gruppetto.operators.ranking import ordered_positions
    rng = random.Random(3)
    rows = [(rng.choice(["r1", "r2"]), rng.choice([1, 2, None]), rng.choice(["gc", "stage", "kom"]),
             rng.randrange(60), f"id{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "race string, stage int, category string, score int, rid string")
    order_cells = [F.col("stage").asc_nulls_last(), F.col("category").asc()]
    order_rows = [F.col("score").asc(), F.col("rid").asc()]
    expected = df.withColumn("position", F.row_number().over(
        Window.partitionBy("race").orderBy(*order_cells, *order_rows)))
    got = ordered_positions(df, ["race"], ["stage", "category"], order_cells, order_rows)
    assert got.columns == expected.columns
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
