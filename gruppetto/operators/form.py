"""Form features of startlist riders from their past results.

For a race with start date D in year Y, a rider's past results fall into
three segments: ``season`` (results of year Y), ``gc`` (overall-classification
results from year Y-3 on) and ``sprint`` (results from year Y-3 on of at least
100 km and at most 1,500 vertical metres).  Seven features sum points up to D:

* ``uci_points``: season, UCI points up to D;
* ``pcs_points_season`` / ``pcs_points_last_60d``: season, points in
  [D-1y, D] / [D-60 days, D];
* ``pcs_gc_points_season`` / ``pcs_sprint_points_season``: their segment in
  [D-1y, D];
* ``pcs_gc_points`` / ``pcs_sprint_points``: their segment weighted by age,
  1 in (D-1y, D], 0.75 in (D-2y, D-1y], 0.5 in (D-3y, D-2y], else 0.

D-n years is the same day n years earlier (29 February becomes the 28th).
The sums come from running totals of each rider's points by day: a sum over a range of days is
the total at its last day less the total before its first.  So an anchor costs the same
few lookups however many results its rider has, and a result is read once
however many races its rider starts in.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gruppetto.functions import years_before

FEATURES = ["uci_points", "pcs_points_season", "pcs_points_last_60d", "pcs_gc_points",
            "pcs_gc_points_season", "pcs_sprint_points", "pcs_sprint_points_season"]
LOOKBACK_YEARS = 3
SPRINT_MIN_KM = 100.0
SPRINT_MAX_VERTICAL = 1500.0
RECENT_DAYS = 60
# Weight of a result by its age in whole years before the start date.
AGE_WEIGHTS = [1.0, 0.75, 0.5]
# Exact types, so that differences of running totals leave no remainder.
POINTS = "decimal(18,6)"
WEIGHT = "decimal(3,2)"


def _sprint_ok(distance: Column, vertical: Column) -> Column:
    return F.coalesce((distance >= F.lit(SPRINT_MIN_KM)) & (vertical <= F.lit(SPRINT_MAX_VERTICAL)),
                      F.lit(False))


def segment_flags(history: DataFrame) -> DataFrame:
    """Dated history rows with ``gc_row`` and ``sprint_row`` flags and null
    points as 0; identical rows once."""
    return (history.dropDuplicates()
            .where(F.col("date").isNotNull())
            .select("rider_id", "date",
                    F.coalesce(F.col("is_gc"), F.lit(False)).alias("gc_row"),
                    _sprint_ok(F.col("distance_km"), F.col("vertical_m")).alias("sprint_row"),
                    F.coalesce(F.col("pcs_points"), F.lit(0.0)).alias("pcs"),
                    F.coalesce(F.col("uci_points"), F.lit(0.0)).alias("uci")))


def daily_points(history: DataFrame) -> DataFrame:
    """Points per rider and day: all UCI points (``uci``), all points (``pcs``) and those of the
    ``gc`` and ``sprint`` segments, as exact decimals."""
    pcs, uci = (F.col(c).cast(POINTS) for c in ("pcs", "uci"))
    return segment_flags(history).groupBy("rider_id", F.col("date").alias("day")).agg(
        F.sum(uci).alias("uci"), F.sum(pcs).alias("pcs"), F.sum(F.when(F.col("gc_row"), pcs)).alias("gc"),
        F.sum(F.when(F.col("sprint_row"), pcs)).alias("sprint"))


def _ranges(d: Column, y: Column) -> Iterator[tuple[str, str, Column, Column, float]]:
    """Feature, kind of points, the day before the first, the last day and the weight of every sum."""
    def before_year(year: Column) -> Column:
        return F.make_date(year - 1, F.lit(12), F.lit(31))

    season, season_end = before_year(y), F.least(d, before_year(y + 1))
    last_year = F.date_sub(years_before(d, 1), 1)
    yield "uci_points", "uci", season, season_end, 1.0
    yield "pcs_points_season", "pcs", F.greatest(season, last_year), season_end, 1.0
    yield "pcs_points_last_60d", "pcs", F.greatest(season, F.date_sub(d, RECENT_DAYS + 1)), season_end, 1.0
    earliest = before_year(y - LOOKBACK_YEARS)
    for segment in ("gc", "sprint"):
        yield f"pcs_{segment}_points_season", segment, F.greatest(earliest, last_year), d, 1.0
        for age, weight in enumerate(AGE_WEIGHTS):
            yield f"pcs_{segment}_points", segment, F.greatest(earliest, years_before(d, age + 1)), years_before(d, age), weight


def form_features(anchors: DataFrame, history: DataFrame) -> DataFrame:
    """Seven form features per anchor row.

    ``anchors``: event_id, event_year, rider_id and ``anchor_date`` (D); the
    year Y is ``event_year``.  ``history``: rider_id, date, is_gc,
    distance_km, vertical_m, pcs_points, uci_points.  Riders without any
    result in range get 0.
    """
    race = ["event_id", "event_year", "rider_id"]
    lookups = [F.struct(F.lit(feature).alias("feature"), F.lit(kind).alias("kind"), day.alias("day"),
                        F.lit(factor).cast(WEIGHT).alias("factor"))
               for feature, kind, before, last, weight in _ranges(F.col("anchor_date"), F.col("event_year"))
               for day, factor in ((before, -weight), (F.greatest(before, last), weight))]
    rows = anchors.select(*race, F.inline(F.array(*lookups))).unionByName(daily_points(history), allowMissingColumns=True)
    # A day's points come before the lookups of that day.
    so_far = Window.partitionBy("rider_id").orderBy("day", F.col("feature").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    total = F.coalesce(*[F.when(F.col("kind") == kind, F.sum(kind).over(so_far)) for kind in ("uci", "pcs", "gc", "sprint")])
    found = rows.select(*race, "feature", (F.col("factor") * total).alias("part")).where("feature is not null")
    return found.groupBy(*race).agg(*[
        F.coalesce(F.sum(F.when(F.col("feature") == f, F.col("part"))).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES])


def startlist_anchors(startlist_rows: DataFrame) -> DataFrame:
    """One row per race (event_id, year of event_date) and distinct rider, with
    the race's start date as anchor."""
    return (startlist_rows.where(F.col("rider_id").isNotNull())
            .select("event_id", F.year("event_date").alias("event_year"), "rider_id",
                    "event_date")
            .groupBy("event_id", "event_year", "rider_id")
            .agg(F.min("event_date").alias("anchor_date")))


def history_segments(anchors: DataFrame, history: DataFrame) -> DataFrame:
    """Each dated history row of an anchored rider, once per segment it is in
    (repeats kept)."""
    rows = history.where(F.col("date").isNotNull())
    joined = anchors.select("event_id", "event_year", "rider_id").join(rows, "rider_id", "inner")
    y = F.col("event_year")
    year = F.year("date")
    names = F.array(
        F.when(year == y, F.lit("season")),
        F.when(F.coalesce(F.col("is_gc"), F.lit(False)) & (year >= y - LOOKBACK_YEARS),
               F.lit("gc")),
        F.when(_sprint_ok(F.col("distance_km"), F.col("vertical_m"))
               & (year >= y - LOOKBACK_YEARS), F.lit("sprint")))
    return (joined.select("event_id", "event_year", "rider_id", "date", "race_name",
                          "pcs_points", "uci_points", F.explode(names).alias("segment"))
            .where(F.col("segment").isNotNull()))
