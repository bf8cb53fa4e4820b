"""Parameters as columns: no event is lost, and no task sorts all rows of the files it reads."""

from __future__ import annotations

from gruppetto.operators import usage


def events(spark):
    """Made-up events: with a page and a time, with another parameter only, with a page twice, without parameters."""
    value = "struct<string_value: string, int_value: bigint, double_value: double>"
    params = [[("page_location", ("a", None, None)), ("engagement_time_msec", (None, 5, None)), ("x", ("y", None, None))],
              [("x", ("y", None, None)), ("z", (None, 1, None))],
              [("page_location", ("a", None, None)), ("page_location", ("b", None, None))], [], None]
    rows = [("20260101", i, "u", "page_view", 0, ("c",) * 5, ("g",) * 3, p) for i, p in enumerate(params)]
    return spark.createDataFrame(rows, f"""event_date string, event_timestamp bigint, user_pseudo_id string, event_name string,
        batch_event_index bigint, device struct<{', '.join(f'{f}: string' for f in usage.DEVICE_FIELDS)}>,
        geo struct<{', '.join(f'{f}: string' for f in usage.GEO_FIELDS)}>, event_params array<struct<key: string, value: {value}>>""")


def test_pivot_keeps_events_without_the_chosen_parameters(spark):
    flat = usage.flatten_events(events(spark), keys=usage.DEFAULT_PIVOT_KEYS)
    found = usage.pivot_params(flat).orderBy("event_timestamp").select("event_timestamp", *usage.DEFAULT_PIVOT_KEYS)
    assert [tuple(r) for r in found.collect()] == [(0, "a", "5"), (1, None, None), (2, "b", None)]


def test_pivot_sorts_only_after_the_shuffle(spark):
    executed = usage.pivot_params(usage.flatten_events(events(spark)))._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in executed
    assert "Sort" not in executed[executed.index("Exchange"):]
