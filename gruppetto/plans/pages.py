"""Queries over the stored web pages: page status, extraction and the build jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gruppetto.operators import extraction as X
from gruppetto.operators import form
from gruppetto.session import materialize
from gruppetto.sources import read_table

# Address of the race site whose pages are stored.
DEFAULT_BASE = "https://www.velodata.example"
LINK_SCOPE = "ridersCont"
LINK_PREFIX = "rider/"


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "race_pages")


def latest_page_versions(spark: SparkSession, root: str) -> DataFrame:
    """Newest successful copy of every stored page."""
    return X.latest_page_versions(_pages(spark, root))


def page_fetch_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's newest fetch succeeded."""
    return X.page_fetch_status(_pages(spark, root))


def page_links(spark: SparkSession, root: str, scope: str = LINK_SCOPE,
               prefix: str = LINK_PREFIX) -> DataFrame:
    """Rider links inside the team blocks of every stored page."""
    return X.page_links(_pages(spark, root), scope, prefix)


def rider_site_keys(spark: SparkSession, root: str) -> DataFrame:
    """Site id of every rider with a stored key page."""
    return X.rider_site_keys(_pages(spark, root))


def rider_history_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Dated past results from the stored rider history pages."""
    return X.rider_history_from_pages(_pages(spark, root))


def stage_profile_scores(spark: SparkSession, root: str) -> DataFrame:
    """Difficulty score of every stage from the route pages."""
    return X.stage_profile_scores(_pages(spark, root))


def stage_dates_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Date of every stage from its stage page."""
    return X.stage_dates(_pages(spark, root))


def result_rows_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Ranks and riders of the stored result and standings pages."""
    return X.result_rows(_pages(spark, root))


def team_time_trial_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Team places of the riders of stored team time trial pages."""
    return X.team_time_trial_ranks(_pages(spark, root))


def race_start_dates(spark: SparkSession, root: str) -> DataFrame:
    """Start date of every race with a stored overview page."""
    return X.race_start_dates(_pages(spark, root))


def race_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Teams and riders of every stored roster page."""
    return X.race_rosters(_pages(spark, root))


def startlist_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rankings of every rider on the stored quality pages."""
    return X.startlist_quality(_pages(spark, root))


def build_stages(spark: SparkSession, root: str) -> DataFrame:
    """Stage calendars of every race with a stored route page."""
    return X.stage_calendar(_pages(spark, root))


def build_results(spark: SparkSession, root: str, as_of=X.DEFAULT_AS_OF) -> DataFrame:
    """Results of every stage dated up to ``as_of``, from the stored result pages."""
    return X.build_results(_pages(spark, root), read_table(spark, root, "race_stages"), as_of)


def build_startlist(spark: SparkSession, root: str) -> DataFrame:
    """Startlists with ranks and form, from the stored race and rider pages."""
    return X.build_startlist(_pages(spark, root), form.form_features, share=materialize)


def page_manifest(spark: SparkSession, root: str, base: str = DEFAULT_BASE) -> DataFrame:
    """Every page the build jobs need."""
    return X.page_manifest(read_table(spark, root, "race_stages"),
                           read_table(spark, root, "startlist_rows"), base)


def missing_pages(spark: SparkSession, root: str, base: str = DEFAULT_BASE) -> DataFrame:
    """Needed pages without a successful stored copy."""
    return X.missing_pages(page_manifest(spark, root, base), _pages(spark, root))


# -- reference SQL (DuckDB) ---------------------------------------------------

LATEST_PAGE_VERSIONS_SQL = """
WITH ok AS (
    SELECT url, fetched_at, html,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, html DESC) AS rn
    FROM race_pages WHERE http_status = 200
),
n AS (SELECT url, count(*) AS n_fetches FROM race_pages GROUP BY url)
SELECT ok.url, ok.fetched_at, ok.html, n.n_fetches FROM ok JOIN n USING (url) WHERE ok.rn = 1"""

PAGE_FETCH_STATUS_SQL = """
WITH last AS (
    SELECT url, http_status AS last_status,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, http_status DESC) AS rn
    FROM race_pages
)
SELECT p.url, count(*) AS n_fetches, count(*) FILTER (WHERE p.http_status = 200) AS n_ok,
       any_value(l.last_status) AS last_status,
       max(p.fetched_at) FILTER (WHERE p.http_status = 200) AS last_ok_at,
       any_value(l.last_status) <> 200 AS blocked
FROM race_pages p JOIN last l ON l.url = p.url AND l.rn = 1
GROUP BY p.url"""

_MANIFEST = f"""
races AS (
    SELECT event_id, event_year FROM race_stages
    UNION SELECT event_id, CAST(year(event_date) AS INTEGER) FROM startlist_rows
),
last AS (SELECT event_id, event_year, max(stage) AS l FROM race_stages GROUP BY ALL),
stages AS (
    SELECT s.event_id, s.event_year, s.stage_id, coalesce(s.stage = l.l, false) AS on_last, l.l
    FROM race_stages s LEFT JOIN last l USING (event_id, event_year)
),
cats AS (SELECT unnest(['gc', 'points', 'kom', 'youth']) AS c),
paths AS (
    SELECT event_id, event_year, 'overview' AS kind, NULL AS category, NULL AS entity,
           format('race/{{}}/{{}}', event_id, event_year) AS path FROM races
    UNION ALL SELECT event_id, event_year, 'roster', NULL, NULL,
           format('race/{{}}/{{}}/startlist/startlist', event_id, event_year) FROM races
    UNION ALL SELECT event_id, event_year, 'quality', NULL, NULL,
           format('race/{{}}/{{}}/startlist/startlist-quality', event_id, event_year) FROM races
    UNION ALL SELECT event_id, event_year, 'calendar', NULL, NULL,
           format('race/{{}}/{{}}/route/stages', event_id, event_year) FROM races
    UNION ALL SELECT event_id, event_year, 'stage_date', NULL, stage_id, stage_id FROM stages
    UNION ALL SELECT event_id, event_year, 'result', 'stage', stage_id,
           stage_id || '/result/result' FROM stages
    UNION ALL SELECT s.event_id, s.event_year, 'result', c.c, s.stage_id,
           CASE WHEN NOT s.on_last THEN s.stage_id || '-' || c.c
                WHEN s.event_year <= 2023 AND c.c <> 'gc'
                  THEN format('race/{{}}/{{}}/stage-{{}}-{{}}', s.event_id, s.event_year, s.l, c.c)
                ELSE format('race/{{}}/{{}}/{{}}', s.event_id, s.event_year, c.c) END
    FROM stages s, cats c
    UNION ALL SELECT DISTINCT event_id, CAST(year(event_date) AS INTEGER), 'rider_key', NULL,
           rider_id, rider_id || '/start' FROM startlist_rows WHERE rider_id IS NOT NULL
),
manifest AS (
    SELECT DISTINCT event_id, event_year, kind, category, entity,
           '{DEFAULT_BASE}/' || path AS url
    FROM paths
)"""

PAGE_MANIFEST_SQL = "WITH " + _MANIFEST + """
SELECT * FROM manifest"""

MISSING_PAGES_SQL = "WITH " + _MANIFEST + """
SELECT * FROM manifest m
WHERE NOT EXISTS (SELECT 1 FROM race_pages p WHERE p.http_status = 200 AND p.url = m.url)"""
