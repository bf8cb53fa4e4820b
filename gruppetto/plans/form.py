"""Queries of rider form: features and segment tags from stored rider history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gruppetto.operators import form
from gruppetto.sources import read_table


def rider_form_features(spark: SparkSession, root: str) -> DataFrame:
    """Seven form features of every startlist rider, up to the race start."""
    anchors = form.startlist_anchors(read_table(spark, root, "startlist_rows"))
    return form.form_features(anchors, read_table(spark, root, "rider_history")).select(
        "event_id", "event_year", "rider_id", *form.FEATURES)


def form_history_segments(spark: SparkSession, root: str) -> DataFrame:
    """Past results of every startlist rider tagged with their form segments."""
    anchors = form.startlist_anchors(read_table(spark, root, "startlist_rows"))
    return form.history_segments(anchors, read_table(spark, root, "rider_history"))


# -- reference SQL (DuckDB) ---------------------------------------------------

_ANCHORS = """
anchors AS (
    SELECT event_id, CAST(year(event_date) AS INTEGER) AS event_year, rider_id,
           min(event_date) AS d
    FROM startlist_rows WHERE rider_id IS NOT NULL GROUP BY ALL
)"""

RIDER_FORM_FEATURES_SQL = "WITH " + _ANCHORS + """,
hist AS (
    SELECT DISTINCT * FROM rider_history WHERE date IS NOT NULL
),
j AS (
    SELECT a.event_id, a.event_year, a.rider_id, a.d, h.date,
           coalesce(h.pcs_points, 0) AS pcs, coalesce(h.uci_points, 0) AS uci,
           year(h.date) = a.event_year AS season,
           coalesce(h.is_gc, false) AND year(h.date) >= a.event_year - 3 AS gc,
           coalesce(h.distance_km >= 100 AND h.vertical_m <= 1500, false)
             AND year(h.date) >= a.event_year - 3 AS sprint,
           h.date >= CAST(a.d - INTERVAL 1 YEAR AS DATE) AS last_year,
           h.date >= CAST(a.d - INTERVAL 60 DAY AS DATE) AS recent,
           CASE WHEN h.date > CAST(a.d - INTERVAL 1 YEAR AS DATE) THEN 1.0
                WHEN h.date > CAST(a.d - INTERVAL 2 YEAR AS DATE) THEN 0.75
                WHEN h.date > CAST(a.d - INTERVAL 3 YEAR AS DATE) THEN 0.5
                ELSE 0.0 END AS w
    FROM anchors a LEFT JOIN hist h ON h.rider_id = a.rider_id AND h.date <= a.d
)
SELECT event_id, event_year, rider_id,
       coalesce(sum(CASE WHEN season THEN uci END), 0.0) AS uci_points,
       coalesce(sum(CASE WHEN season AND last_year THEN pcs END), 0.0) AS pcs_points_season,
       coalesce(sum(CASE WHEN season AND recent THEN pcs END), 0.0) AS pcs_points_last_60d,
       coalesce(sum(CASE WHEN gc THEN pcs * w END), 0.0) AS pcs_gc_points,
       coalesce(sum(CASE WHEN gc AND last_year THEN pcs END), 0.0) AS pcs_gc_points_season,
       coalesce(sum(CASE WHEN sprint THEN pcs * w END), 0.0) AS pcs_sprint_points,
       coalesce(sum(CASE WHEN sprint AND last_year THEN pcs END), 0.0) AS pcs_sprint_points_season
FROM j GROUP BY event_id, event_year, rider_id"""

FORM_HISTORY_SEGMENTS_SQL = "WITH " + _ANCHORS + """,
j AS (
    SELECT a.event_id, a.event_year, a.rider_id, h.date, h.race_name, h.pcs_points, h.uci_points,
           h.is_gc, h.distance_km, h.vertical_m
    FROM anchors a JOIN rider_history h ON h.rider_id = a.rider_id
    WHERE h.date IS NOT NULL
)
SELECT event_id, event_year, rider_id, date, race_name, pcs_points, uci_points, 'season' AS segment
FROM j WHERE year(date) = event_year
UNION ALL
SELECT event_id, event_year, rider_id, date, race_name, pcs_points, uci_points, 'gc'
FROM j WHERE coalesce(is_gc, false) AND year(date) >= event_year - 3
UNION ALL
SELECT event_id, event_year, rider_id, date, race_name, pcs_points, uci_points, 'sprint'
FROM j WHERE coalesce(distance_km >= 100 AND vertical_m <= 1500, false)
  AND year(date) >= event_year - 3"""
