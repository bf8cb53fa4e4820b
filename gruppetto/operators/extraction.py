"""Rosters, calendars, results and rider histories from stored web pages.

Each job narrows ``race_pages`` to one kind of page by its address, keeps the
newest successful copy of each page, runs the page pass (see
``gruppetto.sources.pages``) and types the raw text with column expressions.
Races come from the page address (``race/<event>/<year>/...``); riders and
stages are the link targets written on the pages.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from gruppetto.functions import (
    TERRAIN_BY_CODE,
    contains_ci,
    day_month_in_year,
    day_month_name_year,
    decimal_comma,
    first_digits,
    map_code,
    number_after,
    rank_number,
    text_to_double,
    trim_all,
)
from gruppetto.sources import pages as P

RACE = ["event_id", "event_year"]
CATEGORIES = P.CATEGORIES
STAGE_KEY = r"race/[^/]+/[0-9]{4}/(?:stage-[0-9]+|prologue)"
# Kinds of stored pages, by the path after the site's base address.
OVERVIEW_PATH = r"^race/([^/]+)/([0-9]{4})$"
ROSTER_PATH = r"^race/([^/]+)/([0-9]{4})/startlist/startlist$"
QUALITY_PATH = r"^race/([^/]+)/([0-9]{4})/startlist/startlist-quality$"
ROUTE_PATH = r"^race/([^/]+)/([0-9]{4})/route/stages$"
STAGE_PAGE_PATH = rf"^({STAGE_KEY})$"
RIDER_KEY_PATH = r"^(rider/[^/]+)/start$"
HISTORY_URL = r"rider\.php\?id=([^&]+)&p=results"
STAGE_RESULT_PATH = rf"^({STAGE_KEY})/result/result$"
STANDING_PATH = rf"^({STAGE_KEY})-(gc|points|kom|youth)$"
FINAL_STANDING_PATH = r"^race/([^/]+)/([0-9]{4})/(gc|points|kom|youth)$"


def _path() -> Column:
    return P.page_path("url")


def _race_from(pattern: str) -> list[Column]:
    return [F.regexp_extract(_path(), pattern, 1).alias("event_id"),
            F.regexp_extract(_path(), pattern, 2).cast("int").alias("event_year")]


def _pages_of(pages: DataFrame, pattern: str, pushed: Column | None = None) -> DataFrame:
    cond = _path().rlike(pattern)
    return P.latest_ok_pages(pages, cond if pushed is None else pushed & cond)


def by_header(name: str, values: str = "cells") -> Column:
    """Value of the first column whose header contains ``name``, any case."""
    hits = F.transform("headers", lambda h: F.coalesce(F.lower(h).contains(name.lower()),
                                                       F.lit(False)))
    idx = F.array_position(hits, True).cast("int")
    return F.when(idx > 0, F.try_element_at(F.col(values), idx))


def cell(n: int, values: str = "cells") -> Column:
    """The n-th (1-based) cell of a table row, null when the row is shorter."""
    return F.try_element_at(F.col(values), F.lit(n))


def _blank_to_null(c: Column) -> Column:
    t = trim_all(c)
    return F.when(F.length(t) > 0, t)


def iso_date(c: Column) -> Column:
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


# -- pages and their status ---------------------------------------------------

def latest_page_versions(pages: DataFrame) -> DataFrame:
    """Per page with a successful fetch: its newest such fetch and all fetches counted."""
    ok = F.col("http_status") == P.OK
    return (pages.groupBy("url")
            .agg(F.max(F.when(ok, F.struct("fetched_at", "html"))).alias("_v"),
                 F.count(F.lit(1)).alias("n_fetches"))
            .where(F.col("_v").isNotNull())
            .select("url", F.col("_v.fetched_at").alias("fetched_at"),
                    F.col("_v.html").alias("html"), "n_fetches"))


def page_fetch_status(pages: DataFrame) -> DataFrame:
    """Per page: fetches, successful fetches, status of the newest fetch, time
    of the newest success and whether the page is blocked now."""
    ok = F.col("http_status") == P.OK
    agg = (pages.groupBy("url")
           .agg(F.count(F.lit(1)).alias("n_fetches"),
                F.count(F.when(ok, F.lit(1))).alias("n_ok"),
                F.max(F.struct("fetched_at", "http_status")).alias("_last"),
                F.max(F.when(ok, F.col("fetched_at"))).alias("last_ok_at")))
    return agg.select("url", "n_fetches", "n_ok",
                      F.col("_last.http_status").alias("last_status"), "last_ok_at",
                      (F.col("_last.http_status") != P.OK).alias("blocked"))


def page_links(pages: DataFrame, scope: str, prefix: str) -> DataFrame:
    """Links under an element of class ``scope`` whose href starts with ``prefix``."""
    newest = P.latest_ok_pages(pages)
    return P.page_pass(newest, partial(P.scoped_links, scope=scope, prefix=prefix), P.LINK_SCHEMA)


# -- riders -------------------------------------------------------------------

def rider_site_keys(pages: DataFrame) -> DataFrame:
    """(rider_id, site_id): the numeric id of a rider's history pages."""
    newest = _pages_of(pages, RIDER_KEY_PATH, F.col("url").endswith("/start"))
    values = P.page_pass(newest, partial(P.element_value, id_="riderid", attr="value"),
                         P.text_schema("site_id"))
    return values.select(F.regexp_extract(_path(), RIDER_KEY_PATH, 1).alias("rider_id"),
                         "site_id")


def rider_history_pages(pages: DataFrame) -> DataFrame:
    """Newest successful history page of every site id: (site_id, url, html)."""
    hist = (pages.where((F.col("http_status") == P.OK) & F.col("url").contains("rider.php?id=")
                        & F.col("url").rlike(HISTORY_URL))
            .withColumn("site_id", F.regexp_extract("url", HISTORY_URL, 1)))
    newest = hist.groupBy("site_id").agg(F.max(F.struct("fetched_at", "html", "url")).alias("_v"))
    return (newest.select("site_id", F.col("_v.url").alias("url"), F.col("_v.html").alias("html"))
            .repartition(P.parse_tasks(pages.sparkSession)))


def rider_history_rows(history_pages: DataFrame) -> DataFrame:
    """Dated past results of each history page (site_id, date, race, points, ...).

    The site id is read again from the page address, so the parsed rows need
    no join back to the pages.
    """
    rows = P.table_rows_pass(history_pages.select("url", "html"), "basic", 1)
    typed = rows.select(
        F.regexp_extract("url", HISTORY_URL, 1).alias("site_id"),
        iso_date(trim_all(by_header("date"))).alias("date"),
        trim_all(by_header("race")).alias("race_name"),
        F.coalesce(trim_all(by_header("type")) == "GC", F.lit(False)).alias("is_gc"),
        text_to_double(by_header("distance")).alias("distance_km"),
        text_to_double(by_header("vert")).alias("vertical_m"),
        text_to_double(by_header("pcs points")).alias("pcs_points"),
        text_to_double(by_header("uci points")).alias("uci_points"))
    return typed.where(F.col("date").isNotNull())


def rider_history_from_pages(pages: DataFrame) -> DataFrame:
    return rider_history_rows(rider_history_pages(pages))


# -- calendars ----------------------------------------------------------------

def _route_pages(pages: DataFrame) -> DataFrame:
    return _pages_of(pages, ROUTE_PATH, F.col("url").endswith("/route/stages"))


def stage_profile_scores(pages: DataFrame) -> DataFrame:
    """(race, stage_id, profile_score) from the second table of the route page."""
    rows = P.table_rows_pass(_route_pages(pages), "basic", 2)
    return (rows.where(cell(2, "hrefs").isNotNull())
            .select(*_race_from(ROUTE_PATH), cell(2, "hrefs").alias("stage_id"),
                    first_digits(cell(3)).alias("profile_score")))


def _profile_code(classes: Column) -> Column:
    profile_cells = F.filter(classes, lambda c: F.array_contains(F.split(c, " "), "profile"))
    tokens = F.split(F.coalesce(F.try_element_at(profile_cells, F.lit(1)), F.lit("")), " ")
    codes = F.filter(tokens, lambda t: t.rlike(r"^p[0-9]+$"))
    return F.try_element_at(codes, F.lit(1))


def stage_calendar(pages: DataFrame) -> DataFrame:
    """Each race's stage calendar from its route page.

    Rows with a blank first cell (rest days) are skipped.  The profile score
    comes from the page's second table, matched on the stage link.
    """
    rows = P.page_pass(_route_pages(pages), partial(P.calendar_rows, cls="basic"), P.CALENDAR_ROW_SCHEMA)
    first = trim_all(cell(1))
    stages = rows.where(first.isNotNull() & (F.length(first) > 0)).select(
        *_race_from(ROUTE_PATH),
        cell(3, "hrefs").alias("stage_id"),
        first.alias("_day"),
        F.split(cell(3, "link_texts"), r" \| ").getItem(0).alias("stage_name"),
        map_code(_profile_code(F.col("classes")), TERRAIN_BY_CODE, passthrough=True)
        .alias("stage_type"),
        _blank_to_null(by_header("departure")).alias("departure"),
        _blank_to_null(by_header("arrival")).alias("arrival"),
        decimal_comma(by_header("km")).alias("distance_km"),
        text_to_double(by_header("vertical")).alias("vertical_m"),
        first_digits(F.col("linked")).alias("profile_score"))
    return (stages.select(*RACE, "stage_id",
                    day_month_in_year(F.col("_day"), F.col("event_year")).alias("date"),
                    number_after("stage_id", "stage-").alias("stage"),
                    "stage_name", "stage_type", "departure", "arrival", "distance_km",
                    "vertical_m", "profile_score"))


def stage_dates(pages: DataFrame) -> DataFrame:
    """(stage_id, date) from the first key-value item of each stage page."""
    newest = _pages_of(pages, STAGE_PAGE_PATH)
    items = P.page_pass(newest, partial(P.first_list_item, cls="keyvalueList"),
                        P.text_schema("item"))
    text = trim_all(F.regexp_replace(F.col("item"), "Date:", ""))
    return items.select(F.regexp_extract(_path(), STAGE_PAGE_PATH, 1).alias("stage_id"),
                        day_month_name_year(text).alias("date"))


# -- results ------------------------------------------------------------------

def _result_url() -> Column:
    path = _path()
    return path.rlike(STAGE_RESULT_PATH) | path.rlike(STANDING_PATH) | path.rlike(FINAL_STANDING_PATH)


def result_rows(pages: DataFrame) -> DataFrame:
    """(url, row_no, rank, rider_id) of stage-result and standings pages."""
    newest = P.latest_ok_pages(pages, _result_url())
    rows = P.page_pass(newest, P.result_rows, P.RESULT_ROW_SCHEMA)
    kept = rows.where(~F.coalesce(contains_ci("rank", "relegated"), F.lit(False)))
    order = Window.partitionBy("url").orderBy("seq")
    return kept.select("url", F.row_number().over(order).cast("int").alias("row_no"),
                       "rank", "rider_id")


def team_time_trial_ranks(pages: DataFrame) -> DataFrame:
    """(url, rank, rider_id): every rider of a team time trial with the team's place."""
    newest = P.latest_ok_pages(pages, F.col("url").endswith("/result/result"))
    rows = P.page_pass(newest, P.team_result_rows, P.TEAM_RESULT_SCHEMA)
    return rows.select("url", F.col("team_index").cast("string").alias("rank"), "rider_id")


def _result_groups(race_stages: DataFrame) -> DataFrame:
    """Last calendar stage of each race, for the final standings pages."""
    return (race_stages.where(F.col("stage").isNotNull())
            .groupBy(*RACE).agg(F.max_by("stage_id", "stage").alias("_last_stage_id")))


def build_results(pages: DataFrame, race_stages: DataFrame, as_of) -> DataFrame:
    """Stage and standings results of every stage dated on or before ``as_of``.

    Output has the layout of ``stage_results``: stage_id, category, rank,
    rider_id, event_id, year, scraped_at (the page's fetch time).  Team time
    trial pages give every rider the team's place.
    """
    newest = P.latest_ok_pages(pages, _result_url())
    ranked = P.page_pass(newest, P.ranked_riders, P.RANKED_RIDER_SCHEMA, keep=["fetched_at"]).where(
        F.when(F.col("of_team"), F.col("url").endswith("/result/result"))
        .otherwise(~F.coalesce(contains_ci("rank", "relegated"), F.lit(False))))
    path = _path()
    typed = ranked.select(
        "rank", "rider_id", F.col("fetched_at").alias("scraped_at"),
        F.regexp_extract(path, r"^race/([^/]+)/", 1).alias("event_id"),
        F.regexp_extract(path, r"^race/[^/]+/([0-9]{4})", 1).cast("int").alias("year"),
        F.when(path.rlike(STAGE_RESULT_PATH), F.regexp_extract(path, STAGE_RESULT_PATH, 1))
         .when(path.rlike(STANDING_PATH), F.regexp_extract(path, STANDING_PATH, 1))
         .alias("_stage_id"),
        F.when(path.rlike(STAGE_RESULT_PATH), F.lit("stage"))
         .when(path.rlike(STANDING_PATH), F.regexp_extract(path, STANDING_PATH, 2))
         .otherwise(F.regexp_extract(path, FINAL_STANDING_PATH, 3)).alias("category"))
    last = _result_groups(race_stages).withColumnRenamed("event_year", "year")
    with_stage = (typed.join(last, ["event_id", "year"], "left")
                  .withColumn("stage_id", F.coalesce("_stage_id", "_last_stage_id")))
    done = race_stages.where(F.col("date").isNotNull()
                             & (F.col("date") <= F.lit(as_of).cast("date")))
    return (with_stage.join(done.select("stage_id"), "stage_id", "left_semi")
            .select("stage_id", "category", "rank", "rider_id", "event_id", "year",
                    "scraped_at"))


def page_results(pages: DataFrame, race_stages: DataFrame, as_of, base: str) -> DataFrame:
    """Current results written on the stored pages, in the layout of ``current_results``.

    A page belongs to the race, stage and category whose address in the page manifest it has; the
    stage's own page must date it on or before ``as_of``.  ``scraped_at`` is the page's fetch time.
    """
    nobody = race_stages.select("event_id", F.col("date").alias("event_date"), F.lit(None).cast("string").alias("rider_id"))
    groups = page_manifest(race_stages, nobody, base).where("kind = 'result'").select(
        *RACE, F.col("entity").alias("stage_id"), "category", "url")
    ridden = stage_dates(pages).where(F.col("date") <= F.lit(as_of).cast("date")).select("stage_id").distinct()
    fetched = pages.where(F.col("http_status") == P.OK).groupBy("url").agg(F.max("fetched_at").alias("scraped_at"))
    rows = result_rows(pages).select("url", "rank", "rider_id").union(team_time_trial_ranks(pages)).distinct()
    return rows.join(groups.join(ridden, "stage_id", "left_semi"), "url").join(fetched, "url").select(
        *RACE, "stage_id", "category", "rank", rank_number("rank").alias("rank_num"), "rider_id", "scraped_at")


# -- startlists ---------------------------------------------------------------

def race_start_dates(pages: DataFrame) -> DataFrame:
    """Each race's raw start date, its date, and the date form is measured from."""
    newest = _pages_of(pages, OVERVIEW_PATH)
    texts = P.page_pass(newest, P.start_date_text, P.text_schema("raw"))
    race = texts.select(*_race_from(OVERVIEW_PATH), "raw")
    raw = F.coalesce(F.col("raw"), F.format_string("01 January %d", F.col("event_year")))
    event_date = day_month_name_year(raw)
    return race.select(*RACE, raw.alias("raw_date"), event_date.alias("event_date"),
                       F.coalesce(event_date, F.make_date(F.col("event_year"), F.lit(5), F.lit(1)))
                       .alias("form_anchor"))


def race_rosters(pages: DataFrame) -> DataFrame:
    """Teams and riders of every stored roster page, with roster confirmation."""
    newest = _pages_of(pages, ROSTER_PATH, F.col("url").endswith("/startlist/startlist"))
    rows = P.page_pass(newest, P.roster_rows, P.ROSTER_SCHEMA)
    return rows.select(*_race_from(ROSTER_PATH), "team_name", "team_id", "roster_confirmed",
                       "rider_name", "rider_id")


def latest_rosters(pages: DataFrame) -> DataFrame:
    """(race, rider_id, rider_name, team_id) of each race's latest roster page that lists a rider."""
    fetched = pages.where((F.col("http_status") == P.OK) & F.col("url").endswith("/startlist/startlist")
                          & _path().rlike(ROSTER_PATH)).select("url", "fetched_at", "html").distinct()
    schema = StructType([P.ROSTER_SCHEMA[0], StructField("fetched_at", TimestampType()), *P.ROSTER_SCHEMA.fields[1:]])
    rows = P.page_pass(fetched.repartition(P.parse_tasks(pages.sparkSession)), P.roster_rows, schema, keep=["fetched_at"]).where(
        "rider_id is not null").select(*_race_from(ROSTER_PATH), "fetched_at", "rider_id", "rider_name", "team_id")
    latest = Window.partitionBy(*RACE)
    return (rows.withColumn("_latest", F.max("fetched_at").over(latest)).where("fetched_at = _latest")
            .groupBy(*RACE, "rider_id").agg(F.min("rider_name").alias("rider_name"), F.min("team_id").alias("team_id")))


def startlist_changes(pages: DataFrame, recrawled: DataFrame, picks: DataFrame) -> DataFrame:
    """Riders on only one of a race's two rosters: ``added`` if on that of ``recrawled``, ``withdrawn``
    if on that of ``pages``; with the race's date and how many entrants picked the rider.

    Races without a roster in either table are left out.  Another name, team or confirmation is
    no change.  ``picks`` are the cleaned picks.
    """
    old, new = latest_rosters(pages), latest_rosters(recrawled)

    def only(rows: DataFrame, others: DataFrame, change: str) -> DataFrame:
        return (rows.join(others.select(*RACE).distinct(), RACE, "left_semi")
                .join(others, [*RACE, "rider_id"], "left_anti").withColumn("change", F.lit(change)))

    dates = race_start_dates(pages.unionByName(recrawled)).select(*RACE, "event_date")
    picked = picks.groupBy(*RACE, "rider_id").agg(F.count_distinct("id").alias("n_entrants"))
    return (only(new, old, "added").unionByName(only(old, new, "withdrawn"))
            .join(dates, RACE, "left").join(picked, [*RACE, "rider_id"], "left")
            .select(*RACE, "event_date", "rider_id", "rider_name", "team_id", "change",
                    F.coalesce("n_entrants", F.lit(0)).cast("bigint").alias("n_entrants")))


def startlist_quality(pages: DataFrame) -> DataFrame:
    """World ranking and ranking within the race of every rider on the quality page."""
    newest = _pages_of(pages, QUALITY_PATH, F.col("url").endswith("/startlist-quality"))
    rows = P.table_rows_pass(newest, "basic", 1)
    link = F.try_element_at(F.filter("hrefs", lambda h: h.isNotNull()), F.lit(1))
    position = trim_all(by_header("pos"))
    return (rows.where(link.isNotNull() & position.isNotNull() & (F.length(position) > 0))
            .select(*_race_from(QUALITY_PATH), link.alias("rider_id"),
                    text_to_double(by_header("pcs")).alias("pcs_rank"),
                    text_to_double(position).alias("event_rank")))


def history_site_ids(pages: DataFrame) -> DataFrame:
    """Site ids with a successful stored history page, read from the addresses
    alone (the html column is never touched)."""
    return (pages.where((F.col("http_status") == P.OK) & F.col("url").contains("rider.php?id=")
                        & F.col("url").rlike(HISTORY_URL))
            .select(F.regexp_extract("url", HISTORY_URL, 1).alias("site_id")).distinct())


def build_startlist(pages: DataFrame, form_features_fn, share=lambda df: df) -> DataFrame:
    """One startlist row per race and rostered rider, with ranks and form.

    ``form_features_fn(anchors, history)`` computes the seven features (see
    ``gruppetto.operators.form.form_features``).  Riders whose key page or
    history page is missing keep null features; an empty history gives 0.
    ``share`` materialises the small extracted tables that two branches read
    (rosters, start dates, rider keys), so each page is parsed once.
    """
    roster = share(race_rosters(pages))
    starts = share(race_start_dates(pages))
    keys = share(rider_site_keys(pages))
    quality = startlist_quality(pages)
    history = (rider_history_rows(rider_history_pages(pages))
               .join(keys, "site_id", "inner").drop("site_id"))
    riders = (roster.select(*RACE, "rider_id").distinct()
              .join(starts.select(*RACE, F.col("form_anchor").alias("anchor_date")), RACE, "left"))
    readable = keys.join(history_site_ids(pages), "site_id", "left_semi").select("rider_id")
    anchors = riders.join(readable, "rider_id", "left_semi").where(F.col("anchor_date").isNotNull())
    form = form_features_fn(anchors, history)
    return (roster
            .join(starts.select(*RACE, "event_date"), RACE, "left")
            .join(quality, RACE + ["rider_id"], "left")
            .join(form, RACE + ["rider_id"], "left")
            .select("event_id", "event_year", "event_date", "team_name", "team_id",
                    "roster_confirmed", "rider_name", "rider_id", "pcs_rank", "event_rank",
                    "uci_points", "pcs_points_season", "pcs_points_last_60d", "pcs_gc_points",
                    "pcs_gc_points_season", "pcs_sprint_points", "pcs_sprint_points_season"))


# -- page manifest ------------------------------------------------------------

def page_manifest(race_stages: DataFrame, startlist_rows: DataFrame, base: str) -> DataFrame:
    """Every page the build jobs need: (race, kind, category, entity, url)."""
    base = base.rstrip("/")
    races = (race_stages.select(*RACE)
             .unionByName(startlist_rows.select("event_id",
                                                F.year("event_date").alias("event_year")))
             .distinct())
    race_root = F.format_string("race/%s/%d", F.col("event_id"), F.col("event_year"))
    race_kinds = F.array(
        F.struct(F.lit("overview").alias("kind"), race_root.alias("path")),
        F.struct(F.lit("roster").alias("kind"), F.concat(race_root, F.lit("/startlist/startlist"))
                 .alias("path")),
        F.struct(F.lit("quality").alias("kind"),
                 F.concat(race_root, F.lit("/startlist/startlist-quality")).alias("path")),
        F.struct(F.lit("calendar").alias("kind"), F.concat(race_root, F.lit("/route/stages"))
                 .alias("path")))
    race_pages = races.select(*RACE, F.inline(race_kinds)).select(
        *RACE, "kind", F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("entity"), "path")

    last = race_stages.groupBy(*RACE).agg(F.max("stage").alias("_last"))
    stages = race_stages.select(*RACE, "stage_id", "stage").join(last, RACE, "left")
    on_last = F.coalesce(F.col("stage") == F.col("_last"), F.lit(False))
    root = F.format_string("race/%s/%d", F.col("event_id"), F.col("event_year"))
    standing = F.when(~on_last, F.concat_ws("-", F.col("stage_id"), F.col("category"))) \
        .when((F.col("event_year") <= 2023) & (F.col("category") != "gc"),
              F.format_string("%s/stage-%d-%s", root, F.col("_last"), F.col("category"))) \
        .otherwise(F.concat_ws("/", root, F.col("category")))
    per_stage = stages.select(*RACE, "stage_id", "stage", "_last",
                              F.explode(F.array(*[F.lit(c) for c in ["stage", *CATEGORIES]]))
                              .alias("category"))
    result_pages = per_stage.select(
        *RACE, F.lit("result").alias("kind"), "category", F.col("stage_id").alias("entity"),
        F.when(F.col("category") == "stage", F.concat(F.col("stage_id"), F.lit("/result/result")))
        .otherwise(standing).alias("path"))
    date_pages = stages.select(*RACE, F.lit("stage_date").alias("kind"),
                               F.lit(None).cast("string").alias("category"),
                               F.col("stage_id").alias("entity"), F.col("stage_id").alias("path"))
    riders = (startlist_rows.where(F.col("rider_id").isNotNull())
              .select("event_id", F.year("event_date").alias("event_year"), "rider_id")
              .distinct())
    rider_pages = riders.select(*RACE, F.lit("rider_key").alias("kind"),
                                F.lit(None).cast("string").alias("category"),
                                F.col("rider_id").alias("entity"),
                                F.concat(F.col("rider_id"), F.lit("/start")).alias("path"))
    everything = (race_pages.unionByName(date_pages).unionByName(result_pages)
                  .unionByName(rider_pages))
    return everything.select(*RACE, "kind", "category", "entity",
                             F.concat(F.lit(base + "/"), F.col("path")).alias("url")).distinct()


def missing_pages(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Manifest rows without any successful stored copy."""
    ok = pages.where(F.col("http_status") == P.OK).select("url")
    return manifest.join(ok, "url", "left_anti").select(*RACE, "kind", "category", "entity", "url")


DEFAULT_AS_OF = dt.date(2026, 8, 20)
