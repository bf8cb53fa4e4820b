"""Rankings and stored tables move their rows no more often than needed, with unchanged results.

All races, entrants and results below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from gruppetto.operators import scoring
from gruppetto.operators.ranking import places_by_score
from gruppetto.sources import sinks
from gruppetto.streaming.merge import replace_partitions

BOARD = "event_id string, event_year int, stage_id string, stage int, id bigint, points bigint"


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_places_with_null_repeated_and_cut_groups(spark):
    rows = [("a", 5, 1), ("a", 5, 900), ("a", 7, 40), ("a", 0, 41), ("a", 5, 2), ("b", 3, -4), ("b", 3, 9),
            ("b", None, 1), ("b", 3, None), (None, 3, 1), ("c", 1, 6), ("c", 1, 6)]
    df = spark.createDataFrame(rows, "race string, points int, id bigint")
    # A row without an id takes the first place of its score, but is not listed.
    for target_rows in (1, 2, 100):
        placed = places_by_score(df, ["race"], "points", "id", "place", target_rows)
        assert sorted(map(tuple, placed.collect())) == [
            ("a", 0, 41, 5), ("a", 5, 1, 2), ("a", 5, 2, 3), ("a", 5, 900, 4), ("a", 7, 40, 1),
            ("b", 3, -4, 2), ("b", 3, 9, 3), ("c", 1, 6, 1), ("c", 1, 6, 2)]
    # Rows move only to meet the offset of their cell; the sizes of large groups come to them.
    assert plan_of(placed).count("SortMergeJoin") == 1


def test_leaderboard_grid_is_dealt_out_once(spark):
    picks = spark.createDataFrame(
        [("r", 2026, 1, "An", "Ant", "x"), ("r", 2026, 1, "An", "Ant", "x"), ("r", 2026, 1, "An", "Ant", None),
         ("r", 2026, 2, "Bo", "Bee", "y"), ("r", 2026, 3, "Cy", "Cat", None), ("s", 2026, 4, "Di", "Dog", "x")],
        "event_id string, event_year int, id bigint, voornaam string, achternaam string, rider_id string")
    ledger = spark.createDataFrame(
        [("r", 2026, "s1", "x", 10), ("r", 2026, "s1", "x", 1), ("r", 2026, "s3", "y", 25), ("r", 2026, "s2", "z", 9),
         ("r", 2026, "rest", "x", 99), ("r", 2026, "s4", "y", 0)],
        "event_id string, event_year int, stage_id string, rider_id string, points bigint")
    calendar = spark.createDataFrame([("r", 2026, f"s{n}", n) for n in (1, 2, 3, 4)] + [("r", 2026, "rest", None), ("s", 2026, "t1", 1)],
                                     "event_id string, event_year int, stage_id string, stage int")
    grids = []
    board = scoring.entrant_leaderboard(picks, ledger, calendar, share=lambda df: grids.append(df) or df)
    # Nobody picked the rider who scored on stage 2, and race s has no results.
    assert sorted((r.stage, r["rank"], r.id, r.achternaam, r.stage_points, r.cumulative_points) for r in board.collect()) == [
        (1, 1, 1, "Ant", 22, 22), (1, 2, 2, "Bee", 0, 0), (1, 3, 3, "Cat", 0, 0),
        (3, 1, 2, "Bee", 25, 25), (3, 2, 1, "Ant", 0, 22), (3, 3, 3, "Cat", 0, 0),
        (4, 1, 2, "Bee", 0, 25), (4, 2, 1, "Ant", 0, 22), (4, 3, 3, "Cat", 0, 0)]
    assert "LeftOuter" not in plan_of(grids[0])


def test_comparing_with_a_table_never_written_costs_no_join(spark, scratch_dir):
    rows = spark.createDataFrame([("r", 2026, "s1", 1, 1, 5)], BOARD)
    stored = sinks.read_stored(spark, os.path.join(scratch_dir, "none"), BOARD)
    assert stored.collect() == [] and stored.schema == rows.schema
    same = rows.join(stored, ["event_id", "event_year"], "left_semi")
    assert same._jdf.queryExecution().optimizedPlan().toString().startswith("LocalRelation <empty>")


def test_computed_rows_of_the_races_written_are_not_filtered(spark, scratch_dir, monkeypatch):
    def board(*races):
        return spark.createDataFrame([(race, 2026, "s1", 1, 1, points) for race, points in races], BOARD)

    def stored():
        return sorted((r.event_id or "", r.points) for r in sinks.read_stored(spark, out, BOARD).collect())

    out = os.path.join(scratch_dir, "ranking")
    races = [(race, 2026) for race in "abc"]
    sinks.write_by_race(board(("a", 1), ("b", 1), ("c", 1)), out, races, computed=True)
    # Rows of other races and without a race are left out; a processed race without rows is cleared.
    sinks.write_by_race(board(("a", 2), ("d", 2), (None, 2)), out, races[:2], computed=True)
    assert stored() == [("a", 2), ("c", 1)]
    monkeypatch.setattr(sinks, "_of_races", lambda *_: pytest.fail("all rows are of the races written"))
    sinks.write_by_race(board(("a", 3), ("c", 3)), out, races, computed=True)
    assert stored() == [("a", 3), ("c", 3)]


def test_stream_merge_writes_a_day_from_one_task(spark, scratch_dir):
    out = os.path.join(scratch_dir, "counts")
    days = [dt.date(2026, 7, 1), dt.date(2026, 7, 2), None]
    counts = spark.createDataFrame([(f"/{n}", n, days[n % 3]) for n in range(60)], "page string, user_count bigint, date date")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in the batches of a stream
    try:
        replace_partitions(counts.repartition(6), out, ["date"])
        replace_partitions(counts.where("date = '2026-07-02'").repartition(6), out, ["date"])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(glob.glob(f"{out}/date=*/*.parquet")) == 3
    assert sorted(map(tuple, spark.read.schema(counts.schema).parquet(out).collect()), key=str) == sorted(map(tuple, counts.collect()), key=str)
