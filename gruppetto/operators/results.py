"""Result scrapes: the current result of every group, typing, ordering and change detection.

A result *group* is one race, stage and category (``stage``, ``gc``,
``points``, ``kom``, ``youth``).  Groups are scraped repeatedly; the current
rows of a group are those of its latest scrape, so a group missing from a
later scrape keeps its earlier rows and a corrected scrape replaces the group
whole.

Copies are removed first and the latest scrape time of a group comes from a
partial aggregate joined back on group and time, so even a group stored many
times over is never gathered into one task.  Positions within a race are
numbered per result group from per-group offsets, and the only window over
scrape times ranks the (few) distinct times of one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gruppetto.functions import contains_ci, number_after, rank_number
from gruppetto.operators.ranking import ordered_positions

RACE = ["event_id", "event_year"]
GROUP = ["event_id", "event_year", "stage_id", "category"]
CATEGORY_ORDER = ["stage", "gc", "points", "kom", "youth"]
# Rank cutoffs of the points table: stage results score to 10th place, the
# standings to 3rd after ordinary stages.
DEFAULT_CUTOFFS = {"stage": 10, "gc": 3, "points": 3, "kom": 3, "youth": 3}


def current_results(stage_results: DataFrame, drop_relegated: bool = True) -> DataFrame:
    """Rows of the latest scrape of every group, identical rows once.

    Output: event_id, event_year, stage_id, category, rank, rank_num, rider_id,
    scraped_at.  ``rank_num`` is the integer rank (``12`` or ``12.0``), null for
    DNF, DNS, DSQ and other statuses.  Ranks containing "relegated" in any case
    are dropped unless ``drop_relegated`` is false.

    Copies are removed first (partial aggregation collapses them on the map
    side), then rows meet their group's latest scrape time through an equi-join
    on group and time, so no group is ever gathered into one task.
    """
    rows = stage_results.select(
        "event_id", F.col("year").alias("event_year"), "stage_id", "category",
        "rank", "rider_id", "scraped_at").dropDuplicates()
    latest = rows.groupBy(*GROUP).agg(F.max("scraped_at").alias("scraped_at"))
    kept = rows.join(latest, GROUP + ["scraped_at"], "left_semi")
    if drop_relegated:
        kept = kept.where(~F.coalesce(contains_ci("rank", "relegated"), F.lit(False)))
    return kept.select(*GROUP, "rank", rank_number("rank").alias("rank_num"),
                       "rider_id", "scraped_at")


def category_rank(col: str = "category"):
    """Sort key putting stage, gc, points, kom, youth first, then others."""
    c = F.col(col)
    expr = F.lit(len(CATEGORY_ORDER))
    for i, name in reversed(list(enumerate(CATEGORY_ORDER))):
        expr = F.when(c == name, F.lit(i)).otherwise(expr)
    return expr


def consolidated_results(current: DataFrame, race_stages: DataFrame) -> DataFrame:
    """Current results with their calendar stage number and an order position.

    ``position`` numbers the rows of each race from 1 by stage (nulls last),
    category order, numeric rank (nulls last), rider and rank text; stage_id and
    scrape time break the remaining ties so the order is total.
    """
    cal = race_stages.select("stage_id", "stage")
    typed = (current.join(cal, "stage_id", "left")
             .withColumn("_cat", category_rank()))
    # Cells are (stage, category) of a race: one result group, or the groups of
    # stages missing from the calendar; rows are numbered within their cell.
    placed = ordered_positions(
        typed, RACE, ["stage", "_cat", "category"],
        [F.col("stage").asc_nulls_last(), F.col("_cat").asc(), F.col("category").asc()],
        [F.col("rank_num").asc_nulls_last(), F.col("rider_id").asc(), F.col("rank").asc(),
         F.col("stage_id").asc(), F.col("scraped_at").asc()])
    return placed.select(
        "event_id", "event_year", "stage_id", "stage", "category", "rank", "rank_num",
        "rider_id", "scraped_at", "position")


def placed_results(current: DataFrame, cutoffs: dict[str, int] | None = None) -> DataFrame:
    """Current results whose numeric rank lies between 0 and the category's cutoff."""
    cutoffs = DEFAULT_CUTOFFS if cutoffs is None else cutoffs
    limit = None
    for cat, k in cutoffs.items():
        limit = (F.when(F.col("category") == cat, F.lit(k)) if limit is None
                 else limit.when(F.col("category") == cat, F.lit(k)))
    return (current.where(F.col("rank_num").between(F.lit(0), limit))
            .select(*GROUP, "rank", "rank_num", "rider_id"))


def completed_results(current: DataFrame, race_stages: DataFrame, as_of) -> DataFrame:
    """Current results of stages with a calendar date on or before ``as_of``."""
    done = race_stages.where(F.col("date").isNotNull() & (F.col("date") <= F.lit(as_of).cast("date")))
    return (current.join(done.select("stage_id"), "stage_id", "left_semi")
            .select(*GROUP, "rank", "rank_num", "rider_id"))


def result_coverage(current_with_relegated: DataFrame) -> DataFrame:
    """Rows per race, stage number (digits after ``stage-``) and category."""
    return (current_with_relegated
            .withColumn("stage_nr", number_after("stage_id", "stage-"))
            .groupBy("event_id", "event_year", "stage_nr", "category")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def changed_result_groups(stage_results: DataFrame) -> DataFrame:
    """Groups whose latest scrape is new or differs from the scrape before it.

    A scrape is the set of distinct (rank, rider_id) pairs of one scrape time;
    order does not matter.  The scrape times of a group (a short list) are
    ranked on their own; the pairs of the two latest scrapes then meet them by
    an equi-join and are compared with aggregates.
    """
    pairs = stage_results.select(
        "event_id", F.col("year").alias("event_year"), "stage_id", "category",
        "scraped_at", "rank", "rider_id").dropDuplicates()
    times = pairs.select(*GROUP, "scraped_at").distinct()
    by_group = Window.partitionBy(*GROUP).orderBy(F.col("scraped_at").desc())
    last_two = (times.withColumn("_scrape", F.row_number().over(by_group))
                .where(F.col("_scrape") <= 2))
    ranked = pairs.join(last_two, GROUP + ["scraped_at"], "inner")
    per_pair = (ranked.groupBy(*GROUP, "rank", "rider_id")
                .agg(F.max(F.col("_scrape") == 1).alias("_in1"),
                     F.max(F.col("_scrape") == 2).alias("_in2")))
    per_group = per_pair.groupBy(*GROUP).agg(
        F.sum(F.col("_in1").cast("long")).alias("n_rows"),
        F.sum(F.col("_in2").cast("long")).alias("_n2"),
        F.sum((F.col("_in1") & F.col("_in2")).cast("long")).alias("_both"))
    stamps = last_two.groupBy(*GROUP).agg(
        F.max(F.when(F.col("_scrape") == 1, F.col("scraped_at"))).alias("latest_scraped_at"),
        F.max(F.when(F.col("_scrape") == 2, F.col("scraped_at"))).alias("previous_scraped_at"))
    summary = per_group.join(stamps, GROUP, "inner")
    changed = (F.col("previous_scraped_at").isNull()
               | (F.col("n_rows") != F.col("_both")) | (F.col("_n2") != F.col("_both")))
    return summary.where(changed).select(*GROUP, "latest_scraped_at", "previous_scraped_at",
                                         "n_rows")


def carry_forward(new: DataFrame, previous: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Merge a new batch of groups into earlier ones, each group replaced whole.

    Groups of ``previous`` that are absent from ``new`` are kept unchanged; a
    group present in ``new`` replaces its earlier rows completely.
    """
    keys = GROUP if keys is None else keys
    gone = previous.join(new.select(*keys).distinct(), keys, "left_anti")
    return new.unionByName(gone.select(*new.columns))


def team_time_trial_stages(race_stages: DataFrame) -> DataFrame:
    """Calendar stages with ``is_ttt``: the name contains ``(TTT)``, case-sensitive."""
    return race_stages.select(
        "stage_id", "event_id", "event_year", "stage",
        F.coalesce(F.col("stage_name").contains("(TTT)"), F.lit(False)).alias("is_ttt"))


def last_stage(race_stages: DataFrame, current: DataFrame) -> DataFrame:
    """Highest calendar stage of each race, and highest calendar stage with results."""
    numbered = race_stages.where(F.col("stage").isNotNull())
    last = numbered.groupBy(*RACE).agg(
        F.max("stage").alias("last_stage"),
        F.max_by("stage_id", "stage").alias("last_stage_id"))
    ridden_ids = current.select("stage_id").distinct()
    ridden = (numbered.join(ridden_ids, "stage_id", "left_semi")
              .groupBy(*RACE).agg(F.max("stage").alias("last_ridden"),
                                  F.max_by("stage_id", "stage").alias("last_ridden_id")))
    return (last.join(ridden, RACE, "left")
            .select(*RACE, "last_stage_id", "last_stage", "last_ridden_id", "last_ridden"))


def changed_group_rows(stage_results: DataFrame) -> DataFrame:
    """Rows of the latest scrape of every changed group (see
    ``changed_result_groups``), in the layout of ``current_results`` with
    relegated rows kept, ready to replace those groups whole."""
    changed = changed_result_groups(stage_results).select(*GROUP)
    current = current_results(stage_results, drop_relegated=False)
    return current.join(changed, GROUP, "left_semi")


def store_changed_groups(stage_results: DataFrame, root: str) -> None:
    """Store only the changed groups, each replacing its stored copy whole.

    The output is partitioned by race, stage and category, so Spark's dynamic
    partition overwrite replaces exactly the groups written; unchanged groups
    are neither rewritten nor touched.
    """
    (changed_group_rows(stage_results).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*GROUP).parquet(root))


STORED_GROUPS = "event_id string, event_year int, stage_id string, category string, rank string, rider_id string, scraped_at timestamp"


def replayed_groups(scrapes: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of the groups to store after ``scrapes`` (in the layout of ``stage_results``) follow
    what is ``stored``, in time order.

    A scrape is the set of a group's (rank, rider_id) pairs at one time.  It replaces the set before
    it if the two differ; an equal one changes nothing, and the rows keep the time of the scrape
    that wrote them.  Scrapes up to the stored time are already part of what is stored, so
    replaying them again gives no rows.
    """
    pairs = scrapes.select("event_id", F.col("year").alias("event_year"), "stage_id", "category", "rank", "rider_id",
                           "scraped_at").dropDuplicates()

    def sets(rows: DataFrame, is_stored: bool) -> DataFrame:
        content = F.sha2(F.to_json(F.sort_array(F.collect_list(F.struct("rank", "rider_id"))), {"ignoreNullFields": "false"}), 256)
        return rows.groupBy(*GROUP, "scraped_at").agg(content.alias("content")).withColumn("is_stored", F.lit(is_stored))

    known = sets(stored, True)
    new = sets(pairs, False).join(known.select(*GROUP, F.col("scraped_at").alias("stored_at")), GROUP, "left").where(
        "stored_at is null or scraped_at > stored_at").drop("stored_at")
    in_time = Window.partitionBy(*GROUP).orderBy("scraped_at")
    written = new.unionByName(known).withColumn(
        "wrote", ~F.col("is_stored") & ~F.col("content").eqNullSafe(F.lag("content").over(in_time)))
    last = written.groupBy(*GROUP).agg(F.max("scraped_at").alias("scraped_at"),
                                       F.max(F.when(F.col("wrote"), F.col("scraped_at"))).alias("written_at"))
    return pairs.join(last.where("written_at is not null"), [*GROUP, "scraped_at"]).select(
        *GROUP, "rank", "rider_id", F.col("written_at").alias("scraped_at"))
