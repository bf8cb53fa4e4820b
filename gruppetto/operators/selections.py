"""Team submissions: validation, latest entry per person and one row per pick.

A submission carries two arrays in step, ``rider_ids`` and ``rider_names``.
People may submit several times per race; the latest submission counts and
equal latest times are all kept.  Test entries (surname containing "test") are
dropped after the latest entry has been chosen.

The latest submission is found with an aggregate per race and person and an
equi-join back on person and time, so neither a race holding most entrants
nor a person submitting very often is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gruppetto.functions import contains_ci, iso_instant, is_iso_instant, trim_all, trim_array

RACE = ["event_id", "event_year"]
PERSON = ["event_id", "event_year", "voornaam", "achternaam", "email"]
SUBMISSION_COLUMNS = ["id", "event_id", "event_year", "tijdstip", "voornaam", "achternaam",
                      "email", "rider_ids", "rider_names"]


def arrays_in_step(entries: DataFrame) -> DataFrame:
    """Submissions whose two pick arrays have the same length."""
    return entries.where(F.size("rider_ids") == F.size("rider_names"))


def submission_quarantine(entries: DataFrame) -> DataFrame:
    """(id, reason) for every submission and check it fails.

    ``array_length``: the arrays differ in length; ``null_key``: race, first name,
    surname or email is null or blank; ``bad_time``: tijdstip is not an ISO
    date-time.
    """
    def blank(c: str):
        return F.coalesce(F.length(trim_all(F.col(c))) == 0, F.lit(True))

    checks = F.array(
        F.when(F.size("rider_ids") != F.size("rider_names"), F.lit("array_length")),
        F.when(blank("event_id") | F.col("event_year").isNull() | blank("voornaam")
               | blank("achternaam") | blank("email"), F.lit("null_key")),
        F.when(~is_iso_instant(trim_all(F.col("tijdstip"))), F.lit("bad_time")))
    return (entries.select("id", F.explode(checks).alias("reason"))
            .where(F.col("reason").isNotNull()).distinct())


def trimmed_submissions(entries: DataFrame) -> DataFrame:
    """Usable submissions with trimmed text, trimmed array elements and an instant."""
    cleaned = arrays_in_step(entries).select(
        "id",
        trim_all("event_id").alias("event_id"),
        "event_year",
        iso_instant(trim_all("tijdstip")).alias("tijdstip"),
        trim_all("voornaam").alias("voornaam"),
        trim_all("achternaam").alias("achternaam"),
        trim_all("email").alias("email"),
        trim_array("rider_ids").alias("rider_ids"),
        trim_array("rider_names").alias("rider_names"))
    return cleaned.dropna(subset=PERSON + ["tijdstip"])


def latest_submissions(entries: DataFrame) -> DataFrame:
    """Each person's latest submission per race, all ties kept, arrays intact."""
    subs = trimmed_submissions(entries).dropDuplicates()
    # A partial aggregate finds each person's latest time and an equi-join on
    # person and time keeps the rows at it, so even a person with a very large
    # share of all submissions is never gathered into one task.
    latest = subs.groupBy(*PERSON).agg(F.max("tijdstip").alias("tijdstip"))
    return (subs.join(latest, PERSON + ["tijdstip"], "left_semi")
            .select(*SUBMISSION_COLUMNS))


def explode_picks(submissions: DataFrame) -> DataFrame:
    """One row per submission and array position; empty arrays give one null pick."""
    zipped = F.arrays_zip(F.col("rider_ids").alias("rider_id"),
                          F.col("rider_names").alias("rider_name"))
    base = [c for c in submissions.columns if c not in ("rider_ids", "rider_names")]
    exploded = submissions.select(*base, F.posexplode_outer(zipped).alias("_pos", "_pick"))
    return exploded.select(
        *base,
        F.coalesce(F.col("_pos") + 1, F.lit(1)).cast("int").alias("pick_no"),
        F.col("_pick.rider_id").alias("rider_id"),
        F.col("_pick.rider_name").alias("rider_name"))


def exploded_picks(entries: DataFrame) -> DataFrame:
    """Raw submissions, identical rows once, unnested without any cleaning."""
    subs = arrays_in_step(entries.select(*SUBMISSION_COLUMNS).dropDuplicates())
    return explode_picks(subs)


def clean_selections(entries: DataFrame) -> DataFrame:
    """One clean row per entrant pick of each person's latest submission per race."""
    latest = latest_submissions(entries)
    real = latest.where(~F.coalesce(contains_ci("achternaam", "test"), F.lit(False)))
    return explode_picks(real).select(
        "id", *RACE, "tijdstip", "voornaam", "achternaam", "email", "pick_no",
        "rider_id", "rider_name")


def active_riders(current: DataFrame, race_stages: DataFrame, startlist: DataFrame) -> DataFrame:
    """(race, rider_id) of riders still in the race.

    S is the race's highest-numbered calendar stage with any current result.
    Riders with a numeric gc rank on S are active; if no calendar stage of the
    race has results, every startlist rider is.
    """
    cal = race_stages.where(F.col("stage").isNotNull()).select("stage_id", "stage")
    on_cal = current.join(cal, "stage_id", "inner")
    last = on_cal.groupBy(*RACE).agg(F.max("stage").alias("_s"))
    gc_on_last = (on_cal.where((F.col("category") == "gc") & F.col("rank_num").isNotNull())
                  .join(last, RACE, "inner").where(F.col("stage") == F.col("_s"))
                  .select(*RACE, "rider_id"))
    not_started = (startlist.select(*RACE, "rider_id")
                   .join(last.select(*RACE), RACE, "left_anti"))
    return gc_on_last.unionByName(not_started).distinct()


def active_picks(picks: DataFrame, active: DataFrame) -> DataFrame:
    """Picks with ``active``: the rider still rides the race (false for null picks)."""
    flagged = active.select(*RACE, "rider_id", F.lit(True).alias("_active"))
    return (picks.join(flagged, RACE + ["rider_id"], "left")
            .withColumn("active", F.coalesce(F.col("_active"), F.lit(False)))
            .drop("_active"))


def pick_audit(flagged_picks: DataFrame) -> DataFrame:
    """Entrants, picks, distinct picked and distinct active picked riders per race."""
    return flagged_picks.groupBy(*RACE).agg(
        F.countDistinct("id").alias("n_entrants"),
        F.count("rider_id").alias("n_picks"),
        F.countDistinct("rider_id").alias("n_picked"),
        F.countDistinct(F.when(F.col("active"), F.col("rider_id"))).alias("n_active"))


def rider_prices(prices: DataFrame, curated: DataFrame) -> DataFrame:
    """What every priced rider costs in each race, as ``fav_points``.

    ``prices`` and ``curated`` hold (event_id, event_year, rider_id, fav_points).  A race
    with curated prices uses only these; a rider with several prices costs the highest.
    """
    def highest(df: DataFrame) -> DataFrame:
        return df.groupBy(*RACE, "rider_id").agg(F.max("fav_points").alias("fav_points"))

    listed = curated.select(*RACE).distinct()
    return highest(prices.join(listed, RACE, "left_anti")).unionByName(highest(curated))


def entry_budgets(picks: DataFrame, prices: DataFrame, curated: DataFrame,
                  budget: int = 10) -> DataFrame:
    """What every entrant's picks cost, against the game's budget of favourite points.

    Riders cost what ``rider_prices`` says; one without a price, like a null pick, costs
    nothing.  A repeated pick is paid each time.
    """
    price = F.coalesce(F.col("fav_points"), F.lit(0))
    total = F.sum(price).cast("long")
    return (picks.join(rider_prices(prices, curated), [*RACE, "rider_id"], "left").groupBy(*RACE, "id")
            .agg(F.min("voornaam").alias("voornaam"), F.min("achternaam").alias("achternaam"),
                 F.sum((price > 0).cast("int")).cast("long").alias("n_favorites"), total.alias("price"),
                 (total > budget).alias("over_budget")))
