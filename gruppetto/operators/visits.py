"""How visitors move through the site, and how many come back to a page."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gruppetto.functions import url_path_and_query
from gruppetto.operators.ranking import ordered_positions
from gruppetto.operators.usage import PAGE_KEY, SKETCH_LG_K, dated_pages, engagement_rows, param_value

VISIT = ["user_pseudo_id", "session"]
STEP = ["from_page", "to_page"]


def visit_steps(events: DataFrame) -> DataFrame:
    """Every step of every visit: user, session, ``from_page``, ``to_page`` and the microseconds between.

    A visit is one user's page views with one ``ga_session_id``, in order of time; views of one page
    in a row are one view, which starts with the first.  The first step comes from null and the last
    leads to null.  Views without a session or a page address are left out.
    """
    page = F.regexp_replace(url_path_and_query(param_value(PAGE_KEY)), r"(?s)\?.*", "")
    views = events.where("event_name = 'page_view' and user_pseudo_id is not null").select(
        "user_pseudo_id", param_value("ga_session_id").alias("session"), "event_timestamp", "batch_event_index",
        page.alias("page")).where("session is not null and page is not null")
    in_order = Window.partitionBy(*VISIT).orderBy("event_timestamp", "batch_event_index", "page")
    opened = views.withColumn("before", F.lag("page").over(in_order)).where("before is null or before <> page")
    timed = opened.select(
        *VISIT, "before", "page", (F.col("event_timestamp") - F.lag("event_timestamp").over(in_order)).alias("micros"),
        F.lead("page").over(in_order).isNull().alias("is_last"))
    arrival = F.struct(F.col("before").alias("from_page"), F.col("page").alias("to_page"), "micros")
    end = F.struct(F.col("page").alias("from_page"), F.lit(None).cast("string").alias("to_page"),
                   F.lit(None).cast("long").alias("micros"))
    return timed.select(*VISIT, F.inline(F.array_compact(F.array(arrival, F.when(F.col("is_last"), end)))))


def page_flows(steps: DataFrame) -> DataFrame:
    """How often, in how many visits and how soon visitors go from one page to another.

    ``steps`` are those of ``visit_steps``.  ``share`` is a step's part of all steps from its page.
    The median is taken from positions within each second, so no task gathers all times of a
    frequent step.
    """
    flows = (steps.groupBy(*STEP, *VISIT).agg(F.count("*").alias("n")).groupBy(*STEP)
             .agg(F.sum("n").alias("n_steps"), F.count("*").alias("n_visits")))
    timed = steps.where("micros is not null").select(*STEP, "micros", F.floor(F.col("micros") / 1_000_000).alias("second"))
    placed = ordered_positions(timed, STEP, ["second"], [F.asc("second")], [F.asc("micros")])
    middle = placed.join(flows.select(*STEP, "n_steps"), STEP).where("position in ((n_steps + 1) div 2, (n_steps + 2) div 2)")
    medians = middle.groupBy(*STEP).agg((F.avg("micros") / 1_000_000).alias("median_seconds"))
    return flows.join(medians, STEP, "left").select(
        *STEP, "n_steps", "n_visits", (F.col("n_steps") / F.sum("n_steps").over(Window.partitionBy("from_page"))).alias("share"),
        "median_seconds")


def page_user_summaries(events: DataFrame) -> DataFrame:
    """The users of every day, event name and page as one theta sketch, which takes at most 128 kB.

    Summaries of any days can be united, so that users over a longer time are counted without the
    events.  Events without a date or a user are left out.
    """
    return (dated_pages(engagement_rows(events)).where("date is not null and user_pseudo_id is not null")
            .groupBy("date", "event_name", "page").agg(F.theta_sketch_agg("user_pseudo_id", SKETCH_LG_K).alias("users")))


def _n_users(users: Column | str) -> Column:
    return F.coalesce(F.theta_sketch_estimate(F.theta_union_agg(users, SKETCH_LG_K)), F.lit(0)).cast("double")


def page_users_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct users of every event name and page from ``first`` to ``last``, both included."""
    days = summaries.where(F.col("date").between(F.lit(first), F.lit(last)))
    return days.groupBy("event_name", "page").agg(_n_users("users").alias("users"))


def active_page_users(summaries: DataFrame) -> DataFrame:
    """Distinct users of every event name and page in the 7 and the 28 days up to each day.

    Days run from the first to the last summary; one without any user in its 28 days has no row.
    Counts up to 16,384 users are exact, larger ones have a standard error of about 0.8%.
    """
    last = summaries.agg(F.max("date")).first()[0]
    until = F.least(F.date_add("date", 27), F.lit(last).cast("date"))
    counted = summaries.select("event_name", "page", "users", F.col("date").alias("seen"),
                               F.explode(F.sequence("date", until)).alias("date"))
    recent = F.when(F.date_diff("date", "seen") < 7, F.col("users"))
    return counted.groupBy("date", "event_name", "page").agg(_n_users(recent).alias("users_7d"), _n_users("users").alias("users_28d"))
