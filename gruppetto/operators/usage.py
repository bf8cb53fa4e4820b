"""Site-usage events: reading shards, flattening parameters and usage reports.

Events come in daily shards (``event_date``, ``yyyyMMdd``) with nested device
and place structs and an array of key/value parameters.  The reports work on
*engagement rows*: page views and engagement events that carry parameters,
each with its page address and its summed engagement time.

Per-event values are taken from the parameter array with higher-order
functions (``filter``/``aggregate``), so the reports never explode and
re-group the parameters.  All reports are plain aggregations: partial
aggregation on the map side collapses a very active client (one monitoring
client sends about a tenth of all events) before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gruppetto.functions import (
    epoch_micros_to_timestamp,
    numeric_text_to_double,
    plain_number_text,
    shard_to_date,
    url_path_and_query,
)

ENGAGEMENT_EVENTS = ["page_view", "user_engagement"]
DEVICE_FIELDS = ["category", "mobile_brand_name", "mobile_model_name", "operating_system",
                 "language"]
GEO_FIELDS = ["country", "region", "city"]
EVENT_COLUMNS = ["event_date", "event_time", "event_timestamp", "user_pseudo_id", "event_name",
                 "batch_event_index"]
WIDE_COLUMNS = EVENT_COLUMNS + DEVICE_FIELDS + GEO_FIELDS
ENGAGEMENT_KEYS = ["event_date", "event_time", "event_timestamp", "user_pseudo_id",
                   "page_location", "event_name", *DEVICE_FIELDS, *GEO_FIELDS]
PAGE_KEY = "page_location"
ENGAGEMENT_KEY = "engagement_time_msec"
DEFAULT_PIVOT_KEYS = [PAGE_KEY, ENGAGEMENT_KEY]
# Size of a sketch of users (2^14 hashes, 128 kB at most); smaller groups are exact.
SKETCH_LG_K = 14


def event_range(events: DataFrame, start: str, end: str) -> DataFrame:
    """Events of the shards ``start`` to ``end`` (``yyyyMMdd``, inclusive), with
    ``event_time``; late rows stay in the shard they were stored in."""
    return (events.where(F.col("event_date").between(F.lit(start), F.lit(end)))
            .select("event_date",
                    epoch_micros_to_timestamp("event_timestamp").alias("event_time"),
                    "event_timestamp", "user_pseudo_id", "event_name", "batch_event_index",
                    "device", "geo", "event_params"))


def with_event_time(events: DataFrame) -> DataFrame:
    return events.withColumn("event_time", epoch_micros_to_timestamp("event_timestamp"))


def param_text(value: Column) -> Column:
    """Text of a parameter value: the string, else the integer's digits, else
    the double as plain decimal text, else null."""
    return F.coalesce(value["string_value"], value["int_value"].cast("string"),
                      plain_number_text(value["double_value"]))


def param_number(value: Column) -> Column:
    """Number of a parameter value: the string read as a number when present
    (non-numeric text gives null), else the integer, else the double."""
    return (F.when(value["string_value"].isNotNull(), numeric_text_to_double(value["string_value"]))
            .otherwise(F.coalesce(value["int_value"].cast("double"), value["double_value"])))


def flatten_events(events: DataFrame, names: list[str] | None = None, keys: list[str] | None = None) -> DataFrame:
    """One row per parameter of the chosen events (page views and engagement by
    default), device and place fields as columns, ``key`` and text ``value``.

    With ``keys``, only their parameters; an event that has others only keeps its first one, so
    that no event with parameters is lost."""
    params = F.col("event_params")
    if keys is not None:
        chosen = F.filter(params, lambda p: p["key"].isin(*keys))
        params = F.when(F.size(chosen) > 0, chosen).otherwise(F.slice(params, 1, 1))
    names = ENGAGEMENT_EVENTS if names is None else names
    kept = with_event_time(events.where(F.col("event_name").isin(*names)))
    return kept.select(
        *EVENT_COLUMNS,
        *[F.col("device")[f].alias(f) for f in DEVICE_FIELDS],
        *[F.col("geo")[f].alias(f) for f in GEO_FIELDS],
        F.inline(params),
    ).select(*WIDE_COLUMNS, "key", param_text(F.col("value")).alias("value"))


def pivot_params(flat: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per distinct event, one column per chosen key holding the
    greatest value text of that key, null when absent.

    Spark sorts the rows to find the greatest texts.  They are dealt out by event before that, so
    that a task sorts its share of the shuffle and not all rows of the files that it reads."""
    keys = DEFAULT_PIVOT_KEYS if keys is None else keys
    return flat.repartition(*WIDE_COLUMNS).groupBy(*WIDE_COLUMNS).agg(
        *[F.max(F.when(F.col("key") == F.lit(k), F.col("value"))).alias(k) for k in keys])


def engagement_rows(events: DataFrame) -> DataFrame:
    """Engagement per event: page views and engagement events with parameters,
    their page address (greatest value of the key, null if none) and the sum of
    their numeric engagement times (0 when none).  Repeated events each count."""
    kept = with_event_time(events.where(F.col("event_name").isin(*ENGAGEMENT_EVENTS)
                                        & (F.size("event_params") > 0)))
    params = F.col("event_params")
    pages = F.filter(params, lambda p: p["key"] == F.lit(PAGE_KEY))
    times = F.filter(params, lambda p: p["key"] == F.lit(ENGAGEMENT_KEY))
    page = F.array_max(F.transform(pages, lambda p: param_text(p["value"])))
    msec = F.aggregate(times, F.lit(0.0).cast("double"),
                       lambda acc, p: acc + F.coalesce(param_number(p["value"]), F.lit(0.0)))
    return kept.select(
        "event_date", "event_time", "event_timestamp", "user_pseudo_id",
        page.alias("page_location"), "event_name",
        *[F.col("device")[f].alias(f) for f in DEVICE_FIELDS],
        *[F.col("geo")[f].alias(f) for f in GEO_FIELDS],
        msec.alias(ENGAGEMENT_KEY))


def event_engagement(events: DataFrame) -> DataFrame:
    """Engagement milliseconds summed per event, page, device and place."""
    return (engagement_rows(events).groupBy(*ENGAGEMENT_KEYS)
            .agg(F.sum(ENGAGEMENT_KEY).alias(ENGAGEMENT_KEY)))


def dated_pages(rows: DataFrame) -> DataFrame:
    return (rows.withColumn("date", shard_to_date("event_date"))
            .withColumn("page", url_path_and_query(PAGE_KEY)))


def page_paths(events: DataFrame) -> DataFrame:
    """Every distinct page address with its path and query."""
    values = (events.select(F.explode("event_params").alias("p"))
              .where(F.col("p.key") == PAGE_KEY)
              .select(param_text(F.col("p.value")).alias(PAGE_KEY))
              .where(F.col(PAGE_KEY).isNotNull()).distinct())
    return values.select(PAGE_KEY, url_path_and_query(PAGE_KEY).alias("page"))


def daily_page_users(rows: DataFrame) -> DataFrame:
    """Exact distinct users per day, event name and page of engagement rows."""
    return (dated_pages(rows).groupBy("date", "event_name", "page")
            .agg(F.count_distinct("user_pseudo_id").alias("user_count")))


def approx_daily_page_users(rows: DataFrame, lg_config_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct users per day, event name and page from a theta sketch.

    A sketch keeps the smallest 2^lg_config_k hashes of a group's users, so smaller
    groups are counted exactly and larger ones with a standard error of about 0.8%.
    Sketches aggregate on the map side and never shuffle users.
    """
    sketch = F.theta_sketch_agg("user_pseudo_id", lg_config_k)
    return (dated_pages(rows).groupBy("date", "event_name", "page")
            .agg(F.theta_sketch_estimate(sketch).cast("double").alias("approx_users")))


def summed_engagement(rows: DataFrame) -> DataFrame:
    """Engagement rows summed over everything that the usage reports don't tell apart;
    each report is the same from these sums as from the rows."""
    return (rows.groupBy("event_date", "event_name", PAGE_KEY, "user_pseudo_id", "city", "category")
            .agg(F.sum(ENGAGEMENT_KEY).alias(ENGAGEMENT_KEY)))


def user_engagement_minutes(rows: DataFrame) -> DataFrame:
    """Engagement minutes per day, event name, page and user."""
    return (dated_pages(rows).groupBy("date", "event_name", "page", "user_pseudo_id")
            .agg((F.sum(ENGAGEMENT_KEY) / F.lit(60000.0)).alias("minutes")))


def city_engagement(rows: DataFrame) -> DataFrame:
    """Engagement per event name, city and device category, with the city's
    mean total across its rows for ordering."""
    totals = rows.groupBy("event_name", "city", "category").agg(
        F.sum(ENGAGEMENT_KEY).alias("msec"))
    return totals.withColumn("city_mean", F.avg("msec").over(Window.partitionBy("city")))


def param_value(key: str) -> Column:
    """Greatest value text of one parameter of an event, null if it has none."""
    return F.array_max(F.transform(F.filter("event_params", lambda p: p["key"] == F.lit(key)), lambda p: param_text(p["value"])))


def visitor_report(events: DataFrame) -> DataFrame:
    """Users, events, engagement and session length by minute, device, city, page and visitor.

    A session is one user's events with one ``ga_session_id``; its length runs from its first to its
    last event in all of ``events``, also past the minute or page reported on, and counts once
    for each row that the session has events in.  A visitor is ``new`` in the session that holds the
    user's first event, ``returning`` in others, null without a session.  Repeated events count each time.

    Events are summed by session before they meet the sessions, so that a very active user's
    events are never gathered one by one.
    """
    group = ["minute", "category", "operating_system", "city", "page_location"]
    msec = numeric_text_to_double(param_value(ENGAGEMENT_KEY))
    rows = with_event_time(events).select(
        F.date_trunc("minute", "event_time").alias("minute"), F.col("device.category"), F.col("device.operating_system"),
        F.col("geo.city"), param_value(PAGE_KEY).alias("page_location"), "user_pseudo_id",
        param_value("ga_session_id").alias("session"), "event_timestamp",
        (F.col("event_name") == "first_visit").alias("is_first"), msec.alias("msec"))
    summed = rows.groupBy(*group, "user_pseudo_id", "session").agg(
        F.count("*").alias("n_events"), F.max("is_first").alias("is_first"), F.sum("msec").alias("msec"))
    users = rows.groupBy("user_pseudo_id").agg(F.min("event_timestamp").alias("first_event"))
    sessions = (rows.where("session is not null").groupBy("user_pseudo_id", "session")
                .agg(F.min("event_timestamp").alias("begin"), F.max("event_timestamp").alias("end"))
                .join(users, "user_pseudo_id")
                .select("user_pseudo_id", "session", ((F.col("end") - F.col("begin")) / 1_000_000).alias("seconds"),
                        F.when(F.col("begin") == F.col("first_event"), "new").otherwise("returning").alias("visitor")))
    user = F.col("user_pseudo_id")
    return summed.join(sessions, ["user_pseudo_id", "session"], "left").groupBy(*group, "visitor").agg(
        F.count_distinct(user).alias("active_users"), F.count_distinct(F.when(F.col("is_first"), user)).alias("new_users"),
        F.sum("n_events").alias("n_events"), (F.coalesce(F.sum("msec"), F.lit(0.0)) / 1000).alias("engagement_seconds"),
        F.avg("seconds").alias("avg_session_seconds")).select(
        F.to_date("minute").alias("date"), *group, "visitor", "active_users", "new_users", "n_events",
        "engagement_seconds", "avg_session_seconds")
