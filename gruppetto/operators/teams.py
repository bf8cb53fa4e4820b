"""Teams of entrants compared with one another and with the best one possible."""

from __future__ import annotations

import sys
from fractions import Fraction
from math import ceil

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gruppetto.operators.components import connected_components
from gruppetto.operators.ranking import places_overall
from gruppetto.session import materialize

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RACE = ["event_id", "event_year"]
#: Riders that teams must share before they are compared.  More make fewer comparisons, but more keys for each team.
SHARED_RIDERS = 3


def all_time_ranking(standings: DataFrame, picks: DataFrame) -> DataFrame:
    """Everyone who plays, ranked by the points of all their races.

    A person is an email address in any case.  Of several entries in one race only the best
    placed counts; names are those of the latest entry that counts.  Equal totals
    rank by address.
    """
    entries = picks.select(*RACE, "id", F.lower("email").alias("email"), "tijdstip", "voornaam", "achternaam").distinct()
    counted = standings.select(*RACE, "id", "total", "place").join(entries, [*RACE, "id"]).groupBy("email", *RACE).agg(
        F.min(F.struct("place", "total", "tijdstip", "id", "voornaam", "achternaam")).alias("best")).select("email", "best.*")
    people = counted.groupBy("email").agg(
        F.max(F.struct("tijdstip", "id", "voornaam", "achternaam")).alias("latest"), F.count("*").alias("n_races"),
        F.min("place").alias("best_place"), F.sum("total").alias("total")).select(
        "email", "latest.voornaam", "latest.achternaam", "n_races", "best_place", "total")
    return places_overall(people, [F.desc("total"), F.asc("email")])


def copied_teams(picks: DataFrame, min_share: float = 0.7) -> DataFrame:
    """Entrants of a race whose teams are alike, directly or through others, with their group.

    Two teams are alike if the riders in both are at least ``min_share`` of the riders in
    either.  Entrants without riders, and those alike to nobody, have no row.

    Entrants with equal teams are taken together first, however many they are, then teams that
    one rider tells apart.  Only teams that are not together by then are compared, and only if they
    have ``SHARED_RIDERS`` of their rarest riders in common: alike teams share so many riders
    that some of them must be among the rarest of both.
    """
    share = Fraction(str(min_share))
    picked = picks.where("rider_id is not null").select(*RACE, "id", "rider_id")
    rarest_first = F.row_number().over(Window.partitionBy(*RACE).orderBy("n", "rider_id"))
    numbers = materialize(picked.groupBy(*RACE, "rider_id").agg(F.count("*").alias("n")).select(
        *RACE, "rider_id", rarest_first.alias("rider")))
    entrants = materialize(picked.join(numbers, [*RACE, "rider_id"]).groupBy(*RACE, "id").agg(
        F.array_sort(F.collect_set("rider")).alias("riders")))
    teams = materialize(entrants.select(*RACE, "riders").distinct().withColumn("team", F.monotonically_increasing_id()))
    close = connected_components(_one_apart(teams, share))
    groups = connected_components(close.toDF("a", "b").union(_alike(teams, close, share)))
    members = materialize(entrants.join(teams, [*RACE, "riders"]).join(groups.withColumnRenamed("node", "team"), "team", "left").select(
        *RACE, "id", F.coalesce("component", "team").alias("group")))
    sizes = members.groupBy("group").agg(F.min("id").alias("group_id"), F.count("*").alias("n_members")).where("n_members > 1")
    return members.join(sizes, "group").select(*RACE, "id", "group_id", "n_members")


def _one_apart(teams: DataFrame, share: Fraction) -> DataFrame:
    """Links ``(a, b)`` that join all teams with the same riders but for one, where that makes them alike.

    Each team is linked with one other for each of its riders, however many there are.
    """
    without_one = F.transform("riders", lambda r: F.array_remove("riders", r))
    rest = teams.select(*RACE, "team", F.explode(F.concat(F.array("riders"), without_one)).alias("rest")).where(
        F.size("rest") * (share.denominator - share.numerator) >= 2 * share.numerator)
    keys = rest.select("team", F.xxhash64(*RACE, "rest").alias("key"))
    least = F.min("team").over(Window.partitionBy("key"))
    return _checked(keys.select(F.col("team").alias("a"), least.alias("b")).where("a <> b"), teams, share)


def _alike(teams: DataFrame, close: DataFrame, share: Fraction) -> DataFrame:
    """Pairs ``(a, b)`` of alike teams of a race that are not in the same group of ``close``."""
    # Different teams have a rider outside both, so n shared ones are at most n / (n + 1) of all.
    common = SHARED_RIDERS if share == 1 else max(1, min(SHARED_RIDERS, ceil(share / (1 - share))))
    p, q = share.numerator, share.denominator
    # Each bit tells whether an odd number of riders has it, so teams differ in at least as many riders as bits.
    bits = F.expr("aggregate(riders, 0L, (bits, rider) -> bits ^ shiftleft(1L, rider % 64))")
    known = materialize(teams.join(close.withColumnRenamed("node", "team"), "team", "left").select(
        *RACE, "riders", "team", F.coalesce("component", "team").alias("group"), F.size("riders").alias("size"), bits.alias("bits")))

    def keys(least_shared: Column) -> DataFrame:
        """Every choice of ``common`` riders from the rarest, for teams that share ``least_shared`` with one alike."""
        first = F.slice("riders", F.lit(1), F.col("size") - least_shared.cast("int") + common)
        found = known.select(*RACE, "team", "group", "size", "bits", first.alias("rest"), F.array().cast("array<int>").alias("key"))
        for _ in range(common):
            found = found.select(*RACE, "team", "group", "size", "bits", "rest", "key", F.posexplode("rest").alias("at", "rider")).select(
                *RACE, "team", "group", "size", "bits", F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
                F.concat("key", F.array("rider")).alias("key"))
        return found.select(F.xxhash64(*RACE, "key").alias("key"), "team", "group", "size", "bits")

    larger = keys(F.ceil(F.col("size") * p / q)).alias("a")
    smaller = keys(F.ceil(F.col("size") * 2 * p / (p + q))).alias("b")
    sizes = F.col("a.size") + F.col("b.size")
    differ = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits")))
    pairs = larger.join(smaller, "key").where(
        (F.col("a.group") != F.col("b.group")) & (F.col("a.size") >= F.col("b.size"))
        & ((F.col("a.size") > F.col("b.size")) | (F.col("a.team") < F.col("b.team")))
        & (differ * (p + q) <= sizes * (q - p)))
    return _checked(pairs.select(F.col("a.team").alias("a"), F.col("b.team").alias("b")), teams, share)


def _checked(pairs: DataFrame, teams: DataFrame, share: Fraction) -> DataFrame:
    """Those of ``pairs (a, b)`` whose teams are of one race and alike, each once."""
    one, other = (teams.select(F.col("team").alias(end), F.struct(*RACE).alias(f"{end}_race"), F.col("riders").alias(f"{end}_riders"))
                  for end in ("a", "b"))
    both = F.size(F.array_intersect("a_riders", "b_riders"))
    either = F.size("a_riders") + F.size("b_riders") - both
    return pairs.distinct().join(one, "a").join(other, "b").where(
        (F.col("a_race") == F.col("b_race")) & (both * share.denominator >= either * share.numerator)).select("a", "b")


def best_teams(riders: DataFrame, team_size: int = 12, budget: int = 10) -> DataFrame:
    """The team of every race that earned the most points within the budget, one row per rider.

    ``riders`` holds event_id, event_year, rider_id, rider_name, points and price (0 or more).
    Among equally good teams the one whose sorted rider ids come first is taken.  Races in
    which nobody has points have no rows.

    Of riders with the same price, a best team needs only the first ``team_size`` by points, so
    the exact search sees at most ``team_size`` x (``budget`` + 1) riders of a race.
    """
    same_price = Window.partitionBy(*RACE, "price").orderBy(F.desc("points"), "rider_id")
    useful = (riders.where((F.col("points") > 0) & (F.col("price") <= budget))
              .withColumn("_nth", F.row_number().over(same_price)).where(F.col("_nth") <= team_size)
              .select(*RACE, "rider_id", "rider_name", F.col("points").cast("long"), F.col("price").cast("long")))

    def best(race: pd.DataFrame) -> pd.DataFrame:
        race = race.sort_values("rider_id", ignore_index=True)
        team = race.iloc[best_choice(race.points.tolist(), race.price.tolist(), team_size, budget)]
        return team.assign(team_points=team.points.sum(), team_price=team.price.sum())

    return useful.groupBy(*RACE).applyInPandas(
        best, "event_id string, event_year int, rider_id string, rider_name string, points bigint, price bigint, "
              "team_points bigint, team_price bigint")


def best_choice(points: list[int], prices: list[int], size: int, budget: int) -> list[int]:
    """Places of at most ``size`` items with the most points for ``budget``; of equal choices the first in order."""
    most = np.zeros((len(points) + 1, size + 1, budget + 1), dtype=np.int64)  # by first item, items and money left
    for i in reversed(range(len(points))):
        most[i] = most[i + 1]
        taken = most[i + 1, :-1, :budget + 1 - prices[i]] + points[i]
        most[i, 1:, prices[i]:] = np.maximum(most[i, 1:, prices[i]:], taken)
    chosen = []
    for i, (value, price) in enumerate(zip(points, prices)):
        if size and price <= budget and most[i, size, budget] == value + most[i + 1, size - 1, budget - price]:
            chosen.append(i)
            size, budget = size - 1, budget - price
    return chosen
