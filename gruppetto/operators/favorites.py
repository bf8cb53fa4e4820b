"""Rating startlist riders and sorting each race's top riders into price tiers.

A race group is ``(event_id, event_date)``.  Its riders are rated from two
ranks and seven form features:

1. every feature is winsorized at 1% per side within the group,
2. standardised to a z-score within the group,
3. blended into gc, classic, sprinter and stage-form profiles and one
   combined score (grand-tour races use their own blend),
4. the top fifteen by combined score are tiered: grand tours by large drops
   in score, other races by the leader and any clear lead of places 2-3; a
   race whose tiers use fewer than three values is re-tiered by percentiles,
5. only one tier-one rider per team is kept, tiers are priced, and races with
   a curated favourite list take that list instead.

A group is one race's startlist, a few hundred riders, so windows over the
group stay small; features are handled side by side in one pass per step so
that every window shares one exchange on the group key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gruppetto.functions import PRICE_BY_TIER, TIER_BY_OVERRIDE_PRICE, map_code, text_to_double, trim_all

GROUP = ["event_id", "event_date"]
RACE = ["event_id", "event_year"]
RANK_FEATURES = ["pcs_rank", "event_rank"]
FORM_FEATURES = ["uci_points", "pcs_points_season", "pcs_points_last_60d", "pcs_gc_points",
                 "pcs_gc_points_season", "pcs_sprint_points", "pcs_sprint_points_season"]
FEATURES = RANK_FEATURES + FORM_FEATURES
STARTLIST_COLUMNS = ["event_id", "event_year", "event_date", "team_name", "team_id",
                     "roster_confirmed", "rider_name", "rider_id", *FEATURES]
ID_COLUMNS = ["event_id", "event_date", "team_id", "rider_id"]

# Profile blends: each profile adds 1.5 x (z(a) + z(b)) to a shared rank part.
PROFILE_FEATURES = {
    "gc_score": ("pcs_gc_points_season", "pcs_gc_points"),
    "classic_score": ("pcs_points_season", "pcs_points_last_60d"),
    "sprinter_score": ("pcs_sprint_points_season", "pcs_sprint_points"),
    "stage_form_score": ("pcs_gc_points_season", "pcs_points_last_60d"),
}
# Weights of the combined score: grand tours, and every other race.
GRAND_TOUR_WEIGHTS = {"gc_score": 0.48, "sprinter_score": 0.25, "stage_form_score": 0.27}
DEFAULT_WEIGHTS = {"gc_score": 0.5, "classic_score": 0.3, "sprinter_score": 0.2}
GRAND_TOUR_PREFIX = "giro-"

TOP_K = 15
WINSOR_LIMIT = 0.01
GAP_FACTOR = 0.8
MAX_GAP_TIER = 3
PERCENTILE_CUTS = (0.8, 0.333)


def is_grand_tour(event_id: Column | str = "event_id") -> Column:
    c = F.col(event_id) if isinstance(event_id, str) else event_id
    return c.startswith(GRAND_TOUR_PREFIX)


def typed_startlist(startlist_rows: DataFrame) -> DataFrame:
    """Stored startlist rows in fixed types, identical rows once, with ``valid``.

    Text is trimmed of Unicode white space; the nine rank and form texts become
    doubles (``39.0`` is 39; ``-``, ``DNF``, ``NaN``, empty and null are null).
    ``valid`` is false when rider_id, event_id or event_date is null.
    """
    rows = startlist_rows.dropDuplicates()
    typed = rows.select(
        trim_all("event_id").alias("event_id"),
        F.year("event_date").alias("event_year"),
        "event_date",
        trim_all("team_name").alias("team_name"),
        trim_all("team_id").alias("team_id"),
        "roster_confirmed",
        trim_all("rider_name").alias("rider_name"),
        trim_all("rider_id").alias("rider_id"),
        *[text_to_double(c).alias(c) for c in FEATURES])
    valid = (F.col("rider_id").isNotNull() & F.col("event_id").isNotNull()
             & F.col("event_date").isNotNull())
    return typed.withColumn("valid", valid).select(*STARTLIST_COLUMNS, "valid")


def startlist_audit(startlist_rows: DataFrame) -> DataFrame:
    """Rows, riders, teams and confirmed teams per stored startlist."""
    team = trim_all("team_id")
    return (startlist_rows.withColumn("event_year", F.year("event_date"))
            .groupBy(*RACE)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("rider_id").alias("n_riders"),
                 F.count_distinct(team).alias("n_teams"),
                 F.count_distinct(F.when(F.col("roster_confirmed"), F.col("team_id")))
                 .alias("n_confirmed")))


def winsorize(typed: DataFrame, limit: float = WINSOR_LIMIT) -> DataFrame:
    """Clamp every feature to its group's (k+1)-th smallest and largest value.

    k = floor(limit x n) with n the feature's non-null values in the group;
    nulls stay null.  Bounds are order statistics taken in long form (one row
    per group, feature and value), then pivoted back and joined on the group.
    """
    long = (typed.select(*GROUP, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES]))
        .alias("kv"))
        .select(*GROUP, "kv.feature", "kv.value")
        .where(F.col("value").isNotNull()))
    by_feature = Window.partitionBy(*GROUP, "feature")
    ranked = (long
              .withColumn("_n", F.count(F.lit(1)).over(by_feature))
              .withColumn("_up", F.row_number().over(by_feature.orderBy(F.col("value").asc())))
              .withColumn("_down", F.row_number().over(by_feature.orderBy(F.col("value").desc())))
              .withColumn("_k", F.floor(F.col("_n") * F.lit(limit)).cast("int") + 1))
    bounds = (ranked.groupBy(*GROUP).pivot("feature", FEATURES).agg(
        F.max(F.when(F.col("_up") == F.col("_k"), F.col("value"))).alias("lo"),
        F.max(F.when(F.col("_down") == F.col("_k"), F.col("value"))).alias("hi")))
    joined = typed.join(bounds, GROUP, "left")
    clipped = [F.when(F.col(f).isNotNull(),
                      F.least(F.greatest(F.col(f), F.col(f"{f}_lo")), F.col(f"{f}_hi")))
               .alias(f"{f}_w") for f in FEATURES]
    keep = [c for c in typed.columns]
    return joined.select(*keep, *clipped)


def zscores(winsorized: DataFrame) -> DataFrame:
    """Add ``<feature>_z`` from the ``_w`` columns, per group.

    z = (x - mean) / population deviation over non-null values; a feature that
    does not vary (min = max) scores 0 for every row of the group, null rows
    too; a group with no value scores null.
    """
    group = Window.partitionBy(*GROUP)
    cols = []
    for f in FEATURES:
        w = F.col(f"{f}_w")
        lo, hi = F.min(w).over(group), F.max(w).over(group)
        mean, sd = F.avg(w).over(group), F.stddev_pop(w).over(group)
        cols.append(F.when(lo.isNull(), F.lit(None).cast("double"))
                    .when(lo == hi, F.lit(0.0))
                    .otherwise((w - mean) / sd).alias(f"{f}_z"))
    return winsorized.select("*", *cols)


def _z(feature: str) -> Column:
    return F.col(f"{feature}_z")


def _profile(a: str, b: str) -> Column:
    return (F.lit(0.5) * (_z("uci_points") - _z("pcs_rank") - _z("event_rank"))
            + F.lit(1.5) * (_z(a) + _z(b)))


def composite_scores(standardised: DataFrame) -> DataFrame:
    """Add the four profile scores and ``combined_score``."""
    profiles = {name: _profile(a, b) for name, (a, b) in PROFILE_FEATURES.items()}
    scored = standardised.select("*", *[expr.alias(name) for name, expr in profiles.items()])
    gt = reduce(lambda x, y: x + y,
                [F.lit(w) * F.col(p) for p, w in GRAND_TOUR_WEIGHTS.items()])
    default = reduce(lambda x, y: x + y,
                     [F.lit(w) * F.col(p) for p, w in DEFAULT_WEIGHTS.items()])
    return (scored
            .withColumn("stage_form_score",
                        F.when(is_grand_tour(), F.col("stage_form_score")))
            .withColumn("combined_score", F.when(is_grand_tour(), gt).otherwise(default)))


def _score_order() -> list[Column]:
    return [F.col("combined_score").desc_nulls_last(),
            F.col("rider_id").asc_nulls_last(), F.col("team_id").asc_nulls_last()]


def top_riders(scored: DataFrame, k: int = TOP_K) -> DataFrame:
    """Add ``rank``: the place by combined score for the first k riders, else null."""
    rn = F.row_number().over(Window.partitionBy(*GROUP).orderBy(*_score_order()))
    return scored.withColumn("rank", F.when(rn <= k, rn).cast("int"))


def _top(ranked: DataFrame) -> DataFrame:
    top = ranked.where(F.col("rank").isNotNull())
    sigma = F.stddev_pop("combined_score").over(Window.partitionBy(*GROUP))
    return top.withColumn("_sigma", sigma).withColumn(
        "_score", F.col("combined_score"))


def gap_tiers(ranked: DataFrame, factor: float = GAP_FACTOR,
              max_tier: int = MAX_GAP_TIER) -> DataFrame:
    """Tier the top riders by drops of more than ``factor`` x sigma between neighbours."""
    top = _top(ranked)
    by_rank = Window.partitionBy(*GROUP).orderBy("rank")
    prev = F.lag("_score").over(by_rank)
    drop = F.coalesce((prev - F.col("_score") > F.lit(factor) * F.col("_sigma")).cast("int"),
                      F.lit(0))
    running = Window.partitionBy(*GROUP).orderBy("rank").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (top.withColumn("_drop", drop)
            .withColumn("tier", F.least(F.lit(max_tier), F.lit(1) + F.sum("_drop").over(running))
                        .cast("int"))
            .drop("_drop", "_sigma", "_score"))


def podium_tiers(ranked: DataFrame) -> DataFrame:
    """Rank 1 is tier 1; rank 2 or 3 is tier 2 when it leads the next rider by
    more than sigma; every other top rider is tier 3."""
    top = _top(ranked)
    nxt = F.lead("_score").over(Window.partitionBy(*GROUP).orderBy("rank"))
    clear_lead = F.coalesce(F.col("_score") - nxt > F.col("_sigma"), F.lit(False))
    tier = (F.when(F.col("rank") == 1, F.lit(1))
            .when(F.col("rank").isin(2, 3) & clear_lead, F.lit(2))
            .otherwise(F.lit(3)))
    return top.withColumn("tier", tier.cast("int")).drop("_sigma", "_score")


def percentile_tiers(ranked: DataFrame, cuts: tuple[float, float] = PERCENTILE_CUTS) -> DataFrame:
    """The mode's tiers (gap tiers for grand tours, else podium tiers); a race
    whose tiers use fewer than three values is re-tiered by score percentiles.

    Riders without a score get tier 3 then and leave the percentiles as they are."""
    gap = gap_tiers(ranked).where(is_grand_tour())
    podium = podium_tiers(ranked).where(~is_grand_tour())
    tiered = gap.unionByName(podium)
    group = Window.partitionBy(*GROUP)
    score = F.col("combined_score")
    p_hi, p_lo = (F.percentile(score, F.lit(cut)).over(group) for cut in cuts)
    n_tiers = F.size(F.collect_set("tier").over(group))
    retier = (F.when(score >= p_hi, F.lit(1)).when(score >= p_lo, F.lit(2)).otherwise(F.lit(3)))
    return tiered.withColumn("tier", F.when(n_tiers >= 3, F.col("tier")).otherwise(retier)
                             .cast("int"))


def team_tier_cap(ranked: DataFrame, tiered: DataFrame) -> DataFrame:
    """One tier-1 rider per team and race, tiers priced as ``fav_points``;
    riders outside the top get rank, tier and price 0.

    ``ranked`` holds every rider (with a null rank outside the top) and
    ``tiered`` the top riders with their tier; all their columns are kept.
    """
    by_team = Window.partitionBy(*GROUP, "team_id", "tier").orderBy("rank")
    capped = tiered.withColumn(
        "tier", F.when((F.col("tier") == 1) & (F.row_number().over(by_team) > 1), F.lit(2))
        .otherwise(F.col("tier")).cast("int"))
    top = capped.withColumn("fav_points", map_code("tier", PRICE_BY_TIER).cast("int"))
    rest = (ranked.where(F.col("rank").isNull())
            .withColumn("rank", F.lit(0)).withColumn("tier", F.lit(0))
            .withColumn("fav_points", F.lit(0)))
    return top.unionByName(rest)


def clean_overrides(overrides: DataFrame) -> DataFrame:
    """Curated favourites, identical rows once, a race and rider listed twice
    keeping the highest price."""
    return (overrides.select(*RACE, "rider_id", "fav_points").dropDuplicates()
            .groupBy(*RACE, "rider_id").agg(F.max("fav_points").alias("fav_points")))


def apply_overrides(favorites: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace rank, tier and fav_points of every race that has a curated list.

    Listed riders take their price, the tier of that price and a rank from 1 by
    price descending, then rider_id; every other rider of such a race gets 0.
    Races without a list keep their values.  ``favorites`` needs event_id,
    event_year, rider_id and team_id; adaptive execution
    broadcasts the curated list while it is small.
    """
    listed = clean_overrides(overrides).withColumnRenamed("fav_points", "_listed_points")
    races = listed.select(*RACE).distinct().withColumn("_curated", F.lit(True))
    joined = (favorites.join(races, RACE, "left")
              .join(listed, RACE + ["rider_id"], "left"))
    curated = F.coalesce(F.col("_curated"), F.lit(False))
    is_listed = F.col("_listed_points").isNotNull()
    order = Window.partitionBy(*RACE, is_listed).orderBy(
        F.col("_listed_points").desc(), F.col("rider_id").asc(), F.col("team_id").asc_nulls_last())
    rank = F.when(is_listed, F.row_number().over(order)).otherwise(F.lit(0))
    tier = F.coalesce(map_code("_listed_points", TIER_BY_OVERRIDE_PRICE), F.lit(0))
    price = F.coalesce(F.col("_listed_points"), F.lit(0))
    return (joined
            .withColumn("rank", F.when(curated, rank).otherwise(F.col("rank")).cast("int"))
            .withColumn("tier", F.when(curated, tier).otherwise(F.col("tier")).cast("int"))
            .withColumn("fav_points", F.when(curated, price).otherwise(F.col("fav_points"))
                        .cast("int"))
            .drop("_curated", "_listed_points"))


def override_favorites(typed: DataFrame, overrides: DataFrame) -> DataFrame:
    """Curated ranks, tiers and prices of every startlist row of a curated race."""
    races = clean_overrides(overrides).select(*RACE).distinct()
    rows = (typed.select(*RACE, "rider_id", "team_id").join(races, RACE, "left_semi")
            .withColumn("rank", F.lit(0)).withColumn("tier", F.lit(0))
            .withColumn("fav_points", F.lit(0)))
    return apply_overrides(rows, overrides).select(*RACE, "rider_id", "rank", "tier",
                                                   "fav_points")


def unmatched_overrides(startlist_rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Curated favourites of a stored race whose rider is not on its startlist."""
    roster = startlist_rows.select("event_id", F.year("event_date").alias("event_year"),
                                   "rider_id")
    return (overrides.select(*RACE, "rider_id", "fav_points").distinct()
            .join(roster.select(*RACE).distinct(), RACE, "left_semi")
            .join(roster.distinct(), RACE + ["rider_id"], "left_anti"))


def ranked_riders(typed: DataFrame) -> DataFrame:
    """Valid startlist rows with clipped features, z-scores, profiles and top rank."""
    usable = typed.where(F.col("valid"))
    return top_riders(composite_scores(zscores(winsorize(usable))))


def rate_favorites(typed: DataFrame, overrides: DataFrame, share=lambda df: df) -> DataFrame:
    """Every valid startlist row with its features, profile scores, rank, tier
    and price; races with a curated list take the curated ranks and prices.

    ``share`` materialises the ranked riders, which the tiering branches and
    the riders outside the top all read."""
    ranked = share(ranked_riders(typed))
    priced = team_tier_cap(ranked, percentile_tiers(ranked))
    out = apply_overrides(priced, overrides)
    scores = list(PROFILE_FEATURES) + ["combined_score"]
    return out.select(*STARTLIST_COLUMNS, *scores, "rank", "tier", "fav_points")


def favorites_for_year(favorites: DataFrame, year: int) -> DataFrame:
    """Ranked favourites (rank above 0) of races starting in ``year``, best first."""
    return (favorites.where((F.year("event_date") == F.lit(year)) & (F.col("rank") > 0))
            .select("event_id", "event_year", "event_date", "team_id", "rider_id",
                    "rider_name", "combined_score", "rank", "tier", "fav_points"))
