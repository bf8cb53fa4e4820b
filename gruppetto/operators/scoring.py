"""Points, ledgers and leaderboards.

Scoring rules are data: a table ``(phase, category, rank, points)``.  A current
result is an *award row* when its numeric rank lies between 0 and the highest
rank the rules list for its phase and category; rank 0 and ranks without a
rule give 0 points.  Phases:

* ``stage`` / ``ttt`` - category ``stage`` on a numbered calendar stage; ``ttt``
  when the stage name contains ``(TTT)``.
* ``daily``  - the standings (gc, points, kom, youth) on stages below the race's
  last calendar stage L.
* ``final``  - the standings on stage L, booked to stage_id ``final``, which is
  numbered L + 1.

The ledger is small (about twenty rows per stage), so it is aggregated per
rider before it meets the entrants' picks, which grow with the game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gruppetto.operators.ranking import places_by_score

RACE = ["event_id", "event_year"]
STANDINGS = ["gc", "points", "kom", "youth"]
FINAL_STAGE_ID = "final"


def clean_rules(point_rules: DataFrame) -> DataFrame:
    """Rules with repeated (phase, category, rank) rows once."""
    return (point_rules.select("phase", "category", "rank", "points")
            .dropDuplicates(["phase", "category", "rank"]))


def _race_last_stage(race_stages: DataFrame) -> DataFrame:
    return race_stages.groupBy(*RACE).agg(F.max("stage").alias("_last"))


def points_ledger(current: DataFrame, race_stages: DataFrame, point_rules: DataFrame,
                  include_uncalendared: bool = False) -> DataFrame:
    """Every award of every race: stage, daily and final points together.

    ``current`` is the output of ``current_results``.  With
    ``include_uncalendared`` results on stage_ids missing from the calendar also
    score (category ``stage`` as phase ``stage``, standings as ``daily``).

    Output: event_id, event_year, stage_id, phase, category, rider_id, rank_num,
    points (bigint).
    """
    rules = clean_rules(point_rules)
    cutoffs = rules.groupBy("phase", "category").agg(F.max("rank").alias("_cutoff"))
    cal = race_stages.select("stage_id", "stage", "stage_name", F.lit(True).alias("_in_cal"))
    last = _race_last_stage(race_stages)

    rows = (current.where(F.col("rank_num").isNotNull())
            .join(cal, "stage_id", "left")
            .join(last, RACE, "left"))
    in_cal = F.coalesce(F.col("_in_cal"), F.lit(False))
    numbered = in_cal & F.col("stage").isNotNull()
    uncal = ~in_cal if include_uncalendared else F.lit(False)
    is_ttt = F.coalesce(F.col("stage_name").contains("(TTT)"), F.lit(False))
    is_standing = F.col("category").isin(*STANDINGS)
    phase = (F.when((F.col("category") == "stage") & numbered,
                    F.when(is_ttt, F.lit("ttt")).otherwise(F.lit("stage")))
             .when((F.col("category") == "stage") & uncal, F.lit("stage"))
             .when(is_standing & numbered & (F.col("stage") < F.col("_last")), F.lit("daily"))
             .when(is_standing & numbered & (F.col("stage") == F.col("_last")), F.lit("final"))
             .when(is_standing & uncal, F.lit("daily")))
    staged = rows.withColumn("phase", phase).where(F.col("phase").isNotNull())
    eligible = (staged.join(cutoffs, ["phase", "category"], "inner")
                .where(F.col("rank_num").between(F.lit(0), F.col("_cutoff"))))
    scored = eligible.join(rules.withColumnRenamed("rank", "rank_num"),
                           ["phase", "category", "rank_num"], "left")
    return scored.select(
        *RACE,
        F.when(F.col("phase") == "final", F.lit(FINAL_STAGE_ID))
         .otherwise(F.col("stage_id")).alias("stage_id"),
        "phase", "category", "rider_id", "rank_num",
        F.coalesce(F.col("points"), F.lit(0)).cast("long").alias("points"))


def scored_stage_calendar(race_stages: DataFrame, ledger: DataFrame) -> DataFrame:
    """The calendar plus stage ``final`` (numbered L + 1) for races with final awards."""
    cal = race_stages.select(*RACE, "stage_id", "stage")
    finals = (ledger.where(F.col("phase") == "final").select(*RACE).distinct()
              .join(_race_last_stage(race_stages), RACE, "inner")
              .select(*RACE, F.lit(FINAL_STAGE_ID).alias("stage_id"),
                      (F.col("_last") + 1).cast("int").alias("stage")))
    return cal.unionByName(finals)


def rider_stage_totals(ledger: DataFrame) -> DataFrame:
    """Each rider's points per race and stage, 0-point awards included."""
    return (ledger.groupBy(*RACE, "stage_id", "rider_id")
            .agg(F.sum("points").cast("long").alias("stage_points")))


def pick_credits(picks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every pick paired with every award of its rider in the race.

    A rider picked twice by one entrant is credited twice; null picks match
    nothing.
    """
    return (picks.where(F.col("rider_id").isNotNull())
            .join(ledger, RACE + ["rider_id"], "inner")
            .select("id", *RACE, "tijdstip", "voornaam", "achternaam", "email", "pick_no",
                    "stage_id", "rider_id", "phase", "category", "points"))


def credited_points(picks: DataFrame, ledger: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each pick with its rider's points on every numbered scored stage.

    The ledger is summed per rider and stage first, so the join with the picks
    carries one row per rider and stage instead of one per award.
    """
    numbered = calendar.where(F.col("stage").isNotNull()).select(*RACE, "stage_id", "stage")
    per_rider = rider_stage_totals(ledger).join(numbered, RACE + ["stage_id"], "inner")
    return (picks.where(F.col("rider_id").isNotNull())
            .select("id", *RACE, "voornaam", "achternaam", "rider_id")
            .join(per_rider, RACE + ["rider_id"], "inner"))


def stage_totals_of(credited: DataFrame) -> DataFrame:
    return (credited.groupBy(*RACE, "stage_id", "stage", "id", "voornaam", "achternaam")
            .agg(F.sum("stage_points").cast("long").alias("stage_points"))
            .select(*RACE, "stage_id", "stage", "id", "voornaam", "achternaam", "stage_points"))


def entrant_stage_totals(picks: DataFrame, ledger: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each entrant's credited points per race and numbered scored stage."""
    return stage_totals_of(credited_points(picks, ledger, calendar))


def ridden_stages(picks: DataFrame, ledger: DataFrame, calendar: DataFrame) -> DataFrame:
    """Numbered scored stages on which some picked rider has an award row.

    Read from the distinct picked riders of each race (a few hundred per race)
    rather than from the credited picks, which grow with the entrants.
    """
    picked = picks.where(F.col("rider_id").isNotNull()).select(*RACE, "rider_id").distinct()
    numbered = calendar.where(F.col("stage").isNotNull()).select(*RACE, "stage_id", "stage")
    awarded = (rider_stage_totals(ledger).join(picked, RACE + ["rider_id"], "left_semi")
               .select(*RACE, "stage_id").distinct())
    return numbered.join(awarded, RACE + ["stage_id"], "left_semi")


def entrant_leaderboard(picks: DataFrame, ledger: DataFrame, calendar: DataFrame,
                        share=lambda df: df, before: DataFrame | None = None) -> DataFrame:
    """Every entrant of every race after each ridden stage.

    One row per race, entrant and ridden stage: the stage's points (0 when no
    pick scored), the running total in stage order and the place by running
    total, ties to the lower id.  Places come from ``places_by_score``, so a race
    holding most entrants is still spread over many tasks.  They read the grid of
    entrants and stages several times; ``share`` may store it once for all of them.

    With a ``calendar`` that starts later in a race, ``before`` holds the running totals
    (race, id, points) that its entrants start from.
    """
    totals = entrant_stage_totals(picks, ledger, calendar).select(
        *RACE, "stage_id", "id", "stage_points")
    stages = ridden_stages(picks, ledger, calendar)
    entrants = picks.select(*RACE, "id", "voornaam", "achternaam").distinct()
    # The totals are put under the grid as rows without a stage number and dealt out with it by
    # entrant, so that stage points and running totals both come from one shuffle.
    earned = F.sum("stage_points").over(Window.partitionBy(*RACE, "id", "stage_id"))
    grid = (entrants.join(stages, RACE, "inner").unionByName(totals, allowMissingColumns=True)
            .repartition(*RACE, "id")
            .withColumn("stage_points", F.coalesce(earned, F.lit(0)).cast("long"))
            .where(F.col("stage").isNotNull()))
    running = Window.partitionBy(*RACE, "id").orderBy("stage").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    grid = grid.withColumn("cumulative_points", F.sum("stage_points").over(running).cast("long"))
    if before is not None:
        grid = grid.join(before.select(*RACE, "id", F.col("points").alias("_before")), [*RACE, "id"], "left").withColumn(
            "cumulative_points", F.col("cumulative_points") + F.coalesce("_before", F.lit(0))).drop("_before")
    ranked = places_by_score(share(grid), RACE + ["stage_id"], "cumulative_points", "id", "rank")
    return ranked.select(*RACE, "stage_id", "stage", "id", "voornaam", "achternaam",
                         "stage_points", "cumulative_points", "rank")


def final_standings(picks: DataFrame, ledger: DataFrame, calendar: DataFrame,
                    share=lambda df: df) -> DataFrame:
    """Each entrant's total and place after the race's highest ridden stage.

    The running total after the last ridden stage is the entrant's sum over
    all ridden stages, so the standings come from per-entrant totals directly:
    no entrant-by-stage grid and no running window.  Places use
    ``places_by_score`` within the race; entrants without any credit stand at
    0.  ``n_stages`` counts the race's ridden stages.  ``share`` may store the totals,
    which the places read several times.
    """
    per_stage = entrant_stage_totals(picks, ledger, calendar)
    totals = per_stage.groupBy(*RACE, "id").agg(F.sum("stage_points").cast("long").alias("_sum"))
    ridden = (ridden_stages(picks, ledger, calendar).groupBy(*RACE)
              .agg(F.count_distinct("stage_id").alias("n_stages")))
    entrants = (picks.select(*RACE, "id", "voornaam", "achternaam").distinct()
                .join(ridden, RACE, "inner"))
    board = (entrants.join(totals, RACE + ["id"], "left")
             .withColumn("total", F.coalesce(F.col("_sum"), F.lit(0)).cast("long")))
    placed = places_by_score(share(board), RACE, "total", "id", "place")
    return placed.select(*RACE, "id", "voornaam", "achternaam", "total", "place", "n_stages")


def rider_summary(startlist: DataFrame, ledger: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every startlist rider's points on every scored stage of the race.

    ``startlist`` carries event_id, event_year, rider_id, rider_name;
    ``ledger`` should include results on stages missing from the calendar,
    which then have a null stage number and sort last.
    """
    riders = (startlist.groupBy(*RACE, "rider_id")
              .agg(F.min("rider_name").alias("rider_name")))
    stage_nr = calendar.select(*RACE, "stage_id", "stage")
    stages = (ledger.select(*RACE, "stage_id").distinct()
              .join(stage_nr, RACE + ["stage_id"], "left"))
    totals = rider_stage_totals(ledger)
    grid = (riders.join(stages, RACE, "inner")
            .join(totals, RACE + ["stage_id", "rider_id"], "left")
            .withColumn("stage_points", F.coalesce(F.col("stage_points"), F.lit(0)).cast("long")))
    running = (Window.partitionBy(*RACE, "rider_id")
               .orderBy(F.col("stage").asc_nulls_last(), F.col("stage_id").asc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return grid.select(*RACE, "rider_id", "rider_name", "stage_id", "stage", "stage_points",
                       F.sum("stage_points").over(running).cast("long").alias("cumulative_points"))


def entrant_movement(board: DataFrame) -> DataFrame:
    """Each entrant's place change from one ridden stage to the next.

    ``board`` is the entrant leaderboard.  One row per race, entrant and ridden
    stage: the place after the stage, the place after the entrant's previous
    ridden stage (null on the first) and ``places_gained`` = previous place minus
    place, so climbing the board is positive.  The window runs per race and
    entrant, whose rows are bounded by the race's stage count, so a race holding
    most entrants is still spread over many tasks.
    """
    by_entrant = Window.partitionBy(*RACE, "id").orderBy("stage", "stage_id")
    moved = board.withColumn("previous_rank", F.lag("rank").over(by_entrant))
    return moved.select(*RACE, "stage_id", "stage", "id", "voornaam", "achternaam",
                        "cumulative_points", "rank", "previous_rank",
                        (F.col("previous_rank") - F.col("rank")).alias("places_gained"))


def rider_pick_counts(picks: DataFrame, summary: DataFrame) -> DataFrame:
    """How many entrants picked each rider per race, with the rider's points.

    ``picks`` are the cleaned picks, ``summary`` the rider summary.  One row per
    race and picked rider id: ``n_entrants`` counts distinct entrants (an
    entrant listing a rider twice counts once), ``rider_name`` is the smallest
    name the picks give, and ``points`` is the rider's race total from the
    summary, null when the rider has no summary rows in that race (not on its
    startlist, or no scored stage yet).  Both sides are aggregated to one row
    per race and rider before they meet, so a rider picked by a third of all
    entrants costs one partially aggregated group, not a hot join key.
    """
    counts = (picks.where(F.col("rider_id").isNotNull())
              .groupBy(*RACE, "rider_id")
              .agg(F.count_distinct("id").alias("n_entrants"),
                   F.min("rider_name").alias("rider_name")))
    totals = (summary.groupBy(*RACE, "rider_id")
              .agg(F.sum("stage_points").cast("long").alias("points")))
    return (counts.join(totals, RACE + ["rider_id"], "left")
            .select(*RACE, "rider_id", "rider_name", "n_entrants", "points"))
