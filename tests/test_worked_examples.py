"""Small worked examples with values computed by hand from the rules.

Races, riders and people below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gruppetto.operators import favorites as fav
from gruppetto.operators import form, results, scoring, selections
from gruppetto.sources import read_table


def _results(spark, rows):
    t = dt.datetime(2030, 7, 10)
    return spark.createDataFrame(
        [(f"race/tour-x/2030/stage-{s}", c, r, f"rider/{who}", "tour-x", 2030, t)
         for s, c, r, who in rows],
        "stage_id string, category string, rank string, rider_id string, event_id string, "
        "year int, scraped_at timestamp")


@pytest.fixture()
def scoring_inputs(spark, sf_small):
    stages = spark.createDataFrame(
        [(f"race/tour-x/2030/stage-{n}", "tour-x", 2030, n, name)
         for n, name in [(1, "Stage 1 (TTT)"), (2, "Stage 2"), (3, "Stage 3")]],
        "stage_id string, event_id string, event_year int, stage int, stage_name string")
    rows = [(1, "stage", "1", "a"), (1, "stage", "2", "b"), (1, "stage", "2", "c"),
            (1, "stage", "11", "d"), (1, "gc", "1", "a"), (1, "gc", "2", "b"),
            (1, "gc", "3", "c"), (1, "gc", "4", "d"),
            (2, "stage", "1", "c"), (2, "stage", "2", "a"), (2, "stage", "11", "b"),
            (2, "stage", "DNF", "d"), (2, "gc", "1", "c"), (2, "gc", "2", "a"),
            (2, "gc", "3", "b"), (2, "kom", "1", "b"),
            (3, "stage", "1", "b"), (3, "stage", "2", "c"), (3, "stage", "3", "a"),
            (3, "gc", "1", "a"), (3, "gc", "2", "c"), (3, "gc", "3", "b"),
            (3, "kom", "1", "b"), (3, "kom", "6", "a")]
    picks = spark.createDataFrame(
        [(i, "tour-x", 2030, f"P{i}", f"Person{i}", f"rider/{r}")
         for i, rs in [(1, "ab"), (2, "bc"), (3, "d"), (4, "ab")] for r in rs],
        "id bigint, event_id string, event_year int, voornaam string, achternaam string, "
        "rider_id string")
    return stages, rows, picks, read_table(spark, sf_small, "point_rules")


def test_active_riders_example(spark, scoring_inputs):
    stages, rows, picks, _ = scoring_inputs
    startlist = spark.createDataFrame([("tour-x", 2030, f"rider/{r}") for r in "abcd"],
                                      "event_id string, event_year int, rider_id string")

    def active(rows_used):
        current = results.current_results(_results(spark, rows_used))
        found = selections.active_riders(current, stages, startlist).collect()
        return sorted(r["rider_id"][-1] for r in found)

    assert active(rows) == ["a", "b", "c"]
    without_gc3 = [r for r in rows if not (r[0] == 3 and r[1] == "gc")]
    assert active(without_gc3) == []


def _ranked(spark, event_id, scores, teams=None):
    teams = teams or [f"team/{i}" for i in range(len(scores))]
    rows = [(event_id, dt.date(2030, 7, 1), teams[i], f"rider/{i}", float(s), i + 1)
            for i, s in enumerate(scores)]
    return spark.createDataFrame(rows, "event_id string, event_date date, team_id string, "
                                       "rider_id string, combined_score double, rank int")


def _tiers(df):
    return [r["tier"] for r in df.orderBy("rank").collect()]


def test_tier_examples(spark):
    gt = _ranked(spark, "giro-x", [10, 9.5, 5, 4.5, 0, -0.5])
    assert _tiers(fav.gap_tiers(gt)) == [1, 1, 2, 2, 3, 3]
    same_team = _ranked(spark, "giro-x", [10, 9.5, 5, 4.5, 0, -0.5],
                        ["team/t", "team/t", "team/2", "team/3", "team/4", "team/5"])
    capped = fav.team_tier_cap(same_team, fav.percentile_tiers(same_team))
    assert _tiers(capped) == [1, 2, 2, 2, 3, 3]
    default = _ranked(spark, "tour-x", [10, 9, 8, 1, 0.5, 0])
    assert _tiers(fav.podium_tiers(default)) == [1, 3, 2, 3, 3, 3]
    for event_id in ("giro-x", "tour-x"):
        flat = _ranked(spark, event_id, [5, 4, 3, 2, 1])
        assert _tiers(fav.percentile_tiers(flat)) == [1, 2, 2, 3, 3]


def test_form_example(spark):
    anchors = spark.createDataFrame([("tour-x", 2030, "rider/a", dt.date(2030, 7, 1))],
                                    "event_id string, event_year int, rider_id string, "
                                    "anchor_date date")
    days = [("2030-07-02", 1000), ("2030-07-01", 1), ("2030-05-02", 2), ("2030-05-01", 4),
            ("2029-07-01", 8), ("2028-07-01", 16), ("2027-07-01", 32)]
    history = spark.createDataFrame(
        [("rider/a", dt.date.fromisoformat(d), float(p), 0.0, True, 50.0, 0.0) for d, p in days],
        "rider_id string, date date, pcs_points double, uci_points double, is_gc boolean, "
        "distance_km double, vertical_m double")
    got = form.form_features(anchors, history).first()
    assert got["pcs_points_last_60d"] == 3
    assert got["pcs_points_season"] == 7
    assert got["pcs_gc_points_season"] == 15
    assert got["pcs_gc_points"] == 21


def test_normalising_edge_cases(spark):
    rows = [("r", dt.date(2030, 7, 1), "t", f"rider/{i}", float(i)) for i in range(1, 101)]
    rows.append(("r", dt.date(2030, 7, 1), "t", "rider/none", None))
    df = spark.createDataFrame(rows, "event_id string, event_date date, team_id string, "
                                     "rider_id string, pcs_rank double")
    for f in fav.FEATURES[1:]:
        df = df.withColumn(f, F.lit(None).cast("double"))
    w = {r["rider_id"]: r["pcs_rank_w"] for r in fav.winsorize(df).collect()}
    assert (w["rider/1"], w["rider/100"], w["rider/50"], w["rider/none"]) == (2.0, 99.0, 50.0, None)
    small = df.where(F.col("rider_id").isin("rider/1", "rider/2", "rider/3", "rider/none"))
    z = {r["rider_id"]: r["pcs_rank_z"] for r in fav.zscores(fav.winsorize(small)).collect()}
    assert z["rider/none"] is None and z["rider/2"] == 0.0
    assert z["rider/3"] == pytest.approx(1.224745, abs=1e-6)
    assert z["rider/1"] == pytest.approx(-1.224745, abs=1e-6)
    flat = df.where(F.col("rider_id").isin("rider/5", "rider/none")).withColumn(
        "pcs_rank", F.when(F.col("pcs_rank").isNotNull(), F.lit(5.0)))
    flat = flat.unionByName(flat.where("rider_id = 'rider/5'").withColumn("rider_id", F.lit("rider/6")))
    z_flat = [r["pcs_rank_z"] for r in fav.zscores(fav.winsorize(flat)).collect()]
    assert z_flat == [0.0, 0.0, 0.0]


def test_latest_submission_and_test_names(spark):
    rows = [(1, "tour-x", 2030, "2030-06-01 09:00:00", "An", "Sample", "an@example.invalid"),
            (2, "tour-x", 2030, "2030-06-01 10:00:00", "An", "Sample", "an@example.invalid"),
            (3, "tour-x", 2030, "2030-06-01T12:00:00+02:00", "An", "Sample", "an@example.invalid"),
            (4, "tour-x", 2030, "2030-06-01 11:00:00", "Bo", "Other", None),
            (5, "tour-x", 2030, "2030-06-01 11:00:00", "Cy", "TEST", "c@example.invalid"),
            (6, "tour-x", 2030, "2030-06-01 11:00:00", "Di", "Contesto", "d@example.invalid")]
    entries = spark.createDataFrame(
        [(*r, ["rider/a"], ["A"]) for r in rows],
        "id bigint, event_id string, event_year int, tijdstip string, voornaam string, "
        "achternaam string, email string, rider_ids array<string>, rider_names array<string>")
    latest = sorted(r["id"] for r in selections.latest_submissions(entries).collect())
    assert latest == [2, 3, 5, 6]
    kept = sorted({r["id"] for r in selections.clean_selections(entries).collect()})
    assert kept == [2, 3]


def test_overrides_example(spark):
    typed = spark.createDataFrame([("tour-x", 2030, "rider/a", "team/1"),
                                   ("tour-x", 2030, "rider/b", "team/2")],
                                  "event_id string, event_year int, rider_id string, team_id string")
    overrides = spark.createDataFrame([("tour-x", 2030, "rider/b", 5), ("tour-x", 2030, "rider/z", 3)],
                                      "event_id string, event_year int, rider_id string, fav_points int")
    got = {r["rider_id"]: (r["rank"], r["tier"], r["fav_points"])
           for r in fav.override_favorites(typed, overrides).collect()}
    assert got == {"rider/b": (1, 1, 5), "rider/a": (0, 0, 0)}
    startlist = typed.select("event_id", F.make_date(F.lit(2030), F.lit(7), F.lit(1)).alias("event_date"),
                             "rider_id")
    unmatched = [r["rider_id"] for r in fav.unmatched_overrides(startlist, overrides).collect()]
    assert unmatched == ["rider/z"]


def test_numbers_from_text(spark):
    df = spark.createDataFrame([("39",), ("39.0",), ("-",), ("DNF",), ("",)], "v string")
    typed = fav.typed_startlist(
        df.select(F.lit("r").alias("event_id"), F.lit(dt.date(2030, 7, 1)).alias("event_date"),
                  F.lit("T").alias("team_name"), F.lit("t").alias("team_id"),
                  F.lit(None).cast("boolean").alias("roster_confirmed"),
                  F.lit("R").alias("rider_name"), F.col("v").alias("rider_id"),
                  *[F.col("v").alias(f) for f in fav.FEATURES]))
    assert sorted((r["pcs_rank"] for r in typed.collect()), key=lambda x: (x is None, x)) == \
        [39.0, 39.0, None, None, None]



def test_entrant_movement_example(spark):
    board = spark.createDataFrame(
        [("r", 2025, "s1", 1, 1, "An", "A", 10, 2),
         ("r", 2025, "s2", 2, 1, "An", "A", 30, 1),
         ("r", 2025, "final", 3, 1, "An", "A", 30, 2),
         ("r", 2025, "s1", 1, 2, "Bo", "B", 12, 1),
         ("r", 2025, "s2", 2, 2, "Bo", "B", 20, 2),
         ("r", 2025, "final", 3, 2, "Bo", "B", 40, 1),
         # an entrant of another race with the same id moves independently
         ("q", 2025, "s1", 1, 1, "Cy", "C", 0, 1)],
        "event_id string, event_year int, stage_id string, stage int, id long, voornaam string, "
        "achternaam string, cumulative_points long, rank int")
    got = {(r.event_id, r.id, r.stage_id): (r.previous_rank, r.places_gained)
           for r in scoring.entrant_movement(board).collect()}
    assert got == {("r", 1, "s1"): (None, None), ("r", 1, "s2"): (2, 1), ("r", 1, "final"): (1, -1),
                   ("r", 2, "s1"): (None, None), ("r", 2, "s2"): (1, -1), ("r", 2, "final"): (2, 1),
                   ("q", 1, "s1"): (None, None)}


def test_rider_pick_counts_example(spark):
    picks = spark.createDataFrame(
        [(1, "r", 2025, "x", "X One"), (1, "r", 2025, "x", "X One"),  # listed twice, counts once
         (2, "r", 2025, "x", "X Uno"), (2, "r", 2025, "y", "Y"),
         (3, "r", 2025, None, None),  # empty pick list
         (3, "r", 2025, "z", "Z")],  # not on the startlist
        "id long, event_id string, event_year int, rider_id string, rider_name string")
    summary = spark.createDataFrame(
        [("r", 2025, "x", "s1", 5), ("r", 2025, "x", "s2", 7), ("r", 2025, "y", "s1", 0),
         ("r", 2025, "y", "s2", 0), ("r", 2025, "w", "s1", 9)],
        "event_id string, event_year int, rider_id string, stage_id string, stage_points long")
    got = {r.rider_id: (r.rider_name, r.n_entrants, r.points)
           for r in scoring.rider_pick_counts(picks, summary).collect()}
    assert got == {"x": ("X One", 2, 12), "y": ("Y", 1, 0), "z": ("Z", 1, None)}
