"""Queries of the site-usage reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gruppetto.operators import usage, visits
from gruppetto.session import checkpoint_dir, materialize
from gruppetto.sources import read_table

# Shards of the June report used when no range is given.
DEFAULT_START = "20260601"
DEFAULT_END = "20260630"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_events")


def event_range(spark: SparkSession, root: str, start: str = DEFAULT_START,
                end: str = DEFAULT_END) -> DataFrame:
    """Events of an inclusive range of daily shards, with an event time."""
    return usage.event_range(_events(spark, root), start, end)


def flatten_site_events(spark: SparkSession, root: str) -> DataFrame:
    """Page views and engagement events, one row per parameter."""
    return usage.flatten_events(_events(spark, root))


def pivot_event_params(spark: SparkSession, root: str) -> DataFrame:
    """One row per event with page_location and engagement_time_msec columns."""
    return usage.pivot_params(usage.flatten_events(_events(spark, root), keys=usage.DEFAULT_PIVOT_KEYS))


def event_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Engagement milliseconds per event, page, device and place."""
    return usage.event_engagement(_events(spark, root))


def page_paths(spark: SparkSession, root: str) -> DataFrame:
    """Path and query of every page address."""
    return usage.page_paths(_events(spark, root))


def daily_page_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per day, event name and page."""
    return usage.daily_page_users(usage.engagement_rows(_events(spark, root)))


def approx_daily_page_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per day, event name and page."""
    return usage.approx_daily_page_users(usage.engagement_rows(_events(spark, root)))


def user_engagement_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Engagement minutes per day, event name, page and user."""
    return usage.user_engagement_minutes(usage.engagement_rows(_events(spark, root)))


def city_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Engagement per event name, city and device category."""
    return usage.city_engagement(usage.engagement_rows(_events(spark, root)))


def site_usage_reports(events: DataFrame, start: str | None = None,
                       end: str | None = None) -> dict[str, DataFrame]:
    """The three usage reports over the shards ``start`` to ``end``, each bound included
    and open when it is None.

    The events are read and summed once; the three reports are made from the sums.
    """
    if start is not None:
        events = events.where(F.col("event_date") >= start)
    if end is not None:
        events = events.where(F.col("event_date") <= end)
    rows = materialize(usage.summed_engagement(usage.engagement_rows(events)))
    return {"daily_page_users": usage.daily_page_users(rows),
            "user_engagement_minutes": usage.user_engagement_minutes(rows),
            "city_engagement": usage.city_engagement(rows)}


def site_usage(spark: SparkSession, root: str, start: str | None = None,
               end: str | None = None) -> DataFrame:
    """The three usage reports as one long table, over all shards or a range of them.

    ``report`` names the report; each report fills its own columns and leaves
    the others null: daily users in ``user_count``, user minutes in
    ``minutes``, city engagement in ``msec`` and ``city_mean``.
    """
    reports = site_usage_reports(_events(spark, root), start, end)
    out = None
    for name, df in reports.items():
        tagged = df.withColumn("report", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out.select("report", "date", "event_name", "page", "user_pseudo_id", "city",
                      "category", "user_count", "minutes", "msec", "city_mean")


def store_page_users(events: DataFrame, folder: str) -> None:
    """Store the users of every day of ``events`` as summaries, one folder a day; other days stay as they are."""
    (visits.page_user_summaries(events).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(folder))


def active_page_users(spark: SparkSession, root: str) -> DataFrame:
    """Users of each page in the last 7 and 28 days, for every day, from stored daily summaries."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/page-users-{uuid.uuid4().hex}"
    store_page_users(_events(spark, root), folder)
    return visits.active_page_users(spark.read.parquet(folder))


def page_flows(spark: SparkSession, root: str) -> DataFrame:
    """Where visits begin, lead to and end."""
    return visits.page_flows(materialize(visits.visit_steps(read_table(spark, root, "visit_events"))))


# -- reference SQL (DuckDB) ---------------------------------------------------

_WIDE = ("event_date, event_time, event_timestamp, user_pseudo_id, event_name, batch_event_index, "
         "category, mobile_brand_name, mobile_model_name, operating_system, language, "
         "country, region, city")


def _plain(d: str) -> str:
    dec = f"CAST(CAST({d} AS DECIMAL(38,10)) AS VARCHAR)"
    return f"regexp_replace(regexp_replace({dec}, '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')"


_TEXT = ("coalesce(p.value.string_value, CAST(p.value.int_value AS VARCHAR), "
         + _plain("p.value.double_value") + ")")
_NUM_RE = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_NUM = (f"CASE WHEN p.value.string_value IS NOT NULL THEN "
        f"CASE WHEN regexp_matches(trim(p.value.string_value), {_NUM_RE}) "
        f"THEN CAST(trim(p.value.string_value) AS DOUBLE) END "
        f"ELSE coalesce(CAST(p.value.int_value AS DOUBLE), p.value.double_value) END")

_FLAT = f"""
flat AS (
    SELECT e.event_date, make_timestamp(e.event_timestamp) AS event_time, e.event_timestamp,
           e.user_pseudo_id, e.event_name, e.batch_event_index,
           e.device.category, e.device.mobile_brand_name, e.device.mobile_model_name,
           e.device.operating_system, e.device.language,
           e.geo.country, e.geo.region, e.geo.city,
           p.key, {_TEXT} AS value, {_NUM} AS num
    FROM site_events e, unnest(e.event_params) AS t(p)
    WHERE e.event_name IN ('page_view', 'user_engagement')
)"""

_ENGAGEMENT = _FLAT + """,
per_event AS (
    SELECT *, row_number() OVER () AS ev FROM site_events
    WHERE event_name IN ('page_view', 'user_engagement') AND len(event_params) > 0
),
eng_rows AS (
    SELECT e.event_date, make_timestamp(e.event_timestamp) AS event_time, e.event_timestamp,
           e.user_pseudo_id,
           (SELECT max(""" + _TEXT + """) FROM unnest(e.event_params) AS t(p)
            WHERE p.key = 'page_location') AS page_location,
           e.event_name,
           e.device.category, e.device.mobile_brand_name, e.device.mobile_model_name,
           e.device.operating_system, e.device.language,
           e.geo.country, e.geo.region, e.geo.city,
           coalesce((SELECT sum(""" + _NUM + """) FROM unnest(e.event_params) AS t(p)
                     WHERE p.key = 'engagement_time_msec'), 0.0) AS engagement_time_msec
    FROM per_event e
),
dated AS (
    SELECT *, strptime(event_date, '%Y%m%d')::DATE AS date,
           CASE WHEN regexp_matches(page_location,
                    '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)(\\?[^#]*)?(#.*)?$')
                THEN regexp_extract(page_location,
                    '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)(\\?[^#]*)?(#.*)?$', 1)
                  || regexp_extract(page_location,
                    '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)(\\?[^#]*)?(#.*)?$', 2) END AS page
    FROM eng_rows
)"""

EVENT_RANGE_SQL = """
SELECT event_date, make_timestamp(event_timestamp) AS event_time, event_timestamp,
       user_pseudo_id, event_name, batch_event_index, device, geo, event_params
FROM site_events WHERE event_date BETWEEN '20260601' AND '20260630'"""

FLATTEN_SITE_EVENTS_SQL = "WITH " + _FLAT + f"""
SELECT {_WIDE}, key, value FROM flat"""

PIVOT_EVENT_PARAMS_SQL = "WITH " + _FLAT + f"""
SELECT {_WIDE},
       max(CASE WHEN key = 'page_location' THEN value END) AS page_location,
       max(CASE WHEN key = 'engagement_time_msec' THEN value END) AS engagement_time_msec
FROM flat GROUP BY ALL"""

EVENT_ENGAGEMENT_SQL = "WITH " + _ENGAGEMENT + """
SELECT event_date, event_time, event_timestamp, user_pseudo_id, page_location, event_name,
       category, mobile_brand_name, mobile_model_name, operating_system, language,
       country, region, city, sum(engagement_time_msec) AS engagement_time_msec
FROM eng_rows GROUP BY ALL"""

PAGE_PATHS_SQL = """
WITH vals AS (
    SELECT DISTINCT coalesce(p.value.string_value, CAST(p.value.int_value AS VARCHAR),
                    """ + _plain("p.value.double_value") + """) AS page_location
    FROM site_events e, unnest(e.event_params) AS t(p) WHERE p.key = 'page_location'
)
SELECT page_location,
       CASE WHEN regexp_matches(page_location,
                '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)(\\?[^#]*)?(#.*)?$')
            THEN regexp_extract(page_location,
                '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)(\\?[^#]*)?(#.*)?$', 1)
              || regexp_extract(page_location,
                '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)(\\?[^#]*)?(#.*)?$', 2) END AS page
FROM vals WHERE page_location IS NOT NULL"""

DAILY_PAGE_USERS_SQL = "WITH " + _ENGAGEMENT + """
SELECT date, event_name, page, count(DISTINCT user_pseudo_id) AS user_count
FROM dated GROUP BY ALL"""

USER_ENGAGEMENT_MINUTES_SQL = "WITH " + _ENGAGEMENT + """
SELECT date, event_name, page, user_pseudo_id, sum(engagement_time_msec) / 60000.0 AS minutes
FROM dated GROUP BY ALL"""

CITY_ENGAGEMENT_SQL = "WITH " + _ENGAGEMENT + """
SELECT event_name, city, category, msec, avg(msec) OVER (PARTITION BY city) AS city_mean
FROM (SELECT event_name, city, category, sum(engagement_time_msec) AS msec
      FROM eng_rows GROUP BY ALL)"""

ACTIVE_PAGE_USERS_SQL = "WITH " + _ENGAGEMENT + """,
days AS (SELECT DISTINCT date, event_name, page, user_pseudo_id FROM dated
         WHERE date IS NOT NULL AND user_pseudo_id IS NOT NULL),
seen AS (SELECT event_name, page, user_pseudo_id, date AS seen,
                unnest(generate_series(date, least(date + 27, (SELECT max(date) FROM days)), INTERVAL 1 DAY))::DATE AS date
         FROM days)
SELECT date, event_name, page,
       CAST(count(DISTINCT CASE WHEN date - seen < 7 THEN user_pseudo_id END) AS DOUBLE) AS users_7d,
       CAST(count(DISTINCT user_pseudo_id) AS DOUBLE) AS users_28d
FROM seen GROUP BY ALL"""

PAGE_FLOWS_SQL = """
WITH addressed AS (
    SELECT user_pseudo_id, event_timestamp AS t, batch_event_index AS i,
           (SELECT max(""" + _TEXT + """) FROM unnest(event_params) AS u(p) WHERE p.key = 'ga_session_id') AS session,
           (SELECT max(""" + _TEXT + """) FROM unnest(event_params) AS u(p) WHERE p.key = 'page_location') AS address
    FROM visit_events WHERE event_name = 'page_view'
),
views AS (
    SELECT DISTINCT user_pseudo_id, session, t, i,
           regexp_extract(address, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1) AS page
    FROM addressed WHERE session IS NOT NULL AND regexp_matches(address, '^[A-Za-z][A-Za-z0-9+.\\-]*://')
),
opened AS (
    SELECT * FROM views
    WINDOW visit AS (PARTITION BY user_pseudo_id, session ORDER BY t, i, page)
    QUALIFY lag(page) OVER visit IS DISTINCT FROM page
),
steps AS (
    SELECT user_pseudo_id, session, lag(page) OVER visit AS from_page, page AS to_page, t - lag(t) OVER visit AS micros
    FROM opened WINDOW visit AS (PARTITION BY user_pseudo_id, session ORDER BY t, i, page)
    UNION ALL
    SELECT user_pseudo_id, session, arg_max(page, (t, i, page)), NULL, NULL FROM opened GROUP BY user_pseudo_id, session
)
SELECT from_page, to_page, count(*) AS n_steps, count(DISTINCT (user_pseudo_id, session)) AS n_visits,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share, median(micros) / 1e6 AS median_seconds
FROM steps GROUP BY from_page, to_page"""
