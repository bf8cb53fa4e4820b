"""Extraction from stored pages, on small pages built here.

All pages, riders, teams and races below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from gruppetto.operators import extraction as X
from gruppetto.sources.html import parse_html

BASE = "https://www.site.example/"
T0 = dt.datetime(2026, 3, 1, 8, 0, 0)
T1 = dt.datetime(2026, 3, 2, 8, 0, 0)


def page(path, html, fetched_at=T0, status=200):
    return (BASE + path, fetched_at, status, html)


def frame(spark, rows):
    return spark.createDataFrame(rows, "url string, fetched_at timestamp, http_status int, html string")


def wrap(body):
    return f"<!DOCTYPE html><html><head><title>t</title></head><body><div class='page'>{body}</div></body></html>"


RESULT_PAGE = wrap(
    "<div class='resTab hide'><table class='results'><tbody>"
    "<tr><td>1</td><td><a href='rider/old'>OLD</a></td></tr></tbody></table></div>"
    "<div class='resTab'><table class='results'><thead><tr><th>Rnk</th><th>Rider</th></tr></thead>"
    "<tbody>"
    "<tr><td> 1 </td><td><a href='rider/anna-a'>A</a></td><td><a href='team/x'>X</a></td></tr>"
    "<tr><td>relegated</td><td><a href='rider/bert-b'>B</a></td></tr>"
    "<tr><td>2</td><td>no link here</td></tr>"
    "<tr><td>DNF</td><td><a href='team/y'>Y</a><a href='rider/cees-c'>C</a></td></tr>"
    "</tbody></table></div>")

TTT_PAGE = wrap(
    "<ul class='ttt-results'><li class='header'><span>Pos</span></li>"
    "<li><div class='team'>T1</div><table><tr><td>1</td><td><a href='rider/anna-a'>A</a></td></tr>"
    "<tr><td>2</td><td><a href='rider/bert-b'>B</a></td></tr></table></li>"
    "<li><div class='team'>T2</div><table><tr><td>1</td><td><a href='rider/cees-c'>C</a></td></tr>"
    "</table></li></ul>")

ROUTE_PAGE = wrap(
    "<table class='basic'><thead><tr><th>Date</th><th>Day</th><th>Stage</th><th>Profile</th>"
    "<th>KM</th><th>Vertical meters</th><th>Departure</th><th>Arrival</th></tr></thead><tbody>"
    "<tr><td>02/03</td><td>Mon</td><td><a href='race/tour-x/2026/prologue'>Prologue | A › A</a></td>"
    "<td><span class='icon profile p1'></span></td><td>8,5</td><td></td><td>Aa</td><td>Aa</td></tr>"
    "<tr><td></td><td></td><td>Restday</td><td></td><td></td><td></td><td></td><td></td></tr>"
    "<tr><td>04/03</td><td>Wed</td><td><a href='race/tour-x/2026/stage-1'>Stage 1 (TTT) | B › C</a></td>"
    "<td><span class='icon profile p7'></span></td><td>180</td><td>2100</td><td> </td><td>Cc</td></tr>"
    "</tbody></table>"
    "<table class='basic'><thead><tr><th>#</th><th>Stage</th><th>ProfileScore</th></tr></thead><tbody>"
    "<tr><td>1</td><td><a href='race/tour-x/2026/stage-1'>Stage 1</a></td><td>77 pts</td></tr>"
    "<tr><td>2</td><td>none</td><td>5 pts</td></tr>"
    "</tbody></table>")

ROSTER_PAGE = wrap(
    "<ul><li class='team'><div class='ridersCont'><a class='team' href='team/one-2026'> One </a>"
    "<span class='confirmed ok'>v</span><ul><li><a href='rider/anna-a'> ANNA A </a></li>"
    "<li>no link</li></ul></div></li>"
    "<li class='team'><div class='ridersCont'><a class='team' href='team/two-2026'>Two</a>"
    "<span class='confirmed'>v</span><ul><li><a href='rider/bert-b'>BERT B</a>"
    "<a href='rider/other'>x</a></li></ul></div></li>"
    "<li class='team'><div class='ridersCont'><a class='team' href='team/empty'>E</a></div></li></ul>")

QUALITY_PAGE = wrap(
    "<table class='basic'><thead><tr><th>Pos.</th><th>Rider</th><th>PCS Ranking</th><th>Points</th>"
    "</tr></thead><tbody>"
    "<tr><td>1</td><td><a href='rider/anna-a'>A</a></td><td>12</td><td>900</td></tr>"
    "<tr><td>2</td><td><a href='rider/bert-b'>B</a></td><td>-</td><td>800</td></tr>"
    "<tr><td></td><td><a href='rider/cees-c'>C</a></td><td>5</td><td>1</td></tr>"
    "<tr><td>4</td><td>nobody</td><td>5</td><td>1</td></tr>"
    "</tbody></table>")

HISTORY_PAGE = wrap(
    "<table class='basic'><thead><tr><th>Date</th><th>Race</th><th>Type</th><th>Distance</th>"
    "<th>Vert. meters</th><th>PCS points</th><th>UCI points</th></tr></thead><tbody>"
    "<tr><td>2025-06-01</td><td><a href='race/x'> GC Alpha </a></td><td>GC</td><td>150.5</td>"
    "<td>1200</td><td>40</td><td>100</td></tr>"
    "<tr><td>2025-06-02</td><td>Stage Beta</td><td>Stage</td><td></td><td>x</td><td>-</td><td>3</td></tr>"
    "<tr><td>no date</td><td>Gamma</td><td>GC</td><td>1</td><td>1</td><td>1</td><td>1</td></tr>"
    "</tbody></table>")


def test_tree_text_and_classes():
    root = parse_html("<div class='a b'><p>x<br>y</p><input id='k' value='7'></div><p>z")
    div = root.find("div", cls="b")
    assert div is not None and div.text() == "xy"
    assert root.find(id_="k").get("value") == "7"
    assert [p.text() for p in root.find_all("p")] == ["xy", "z"]


def test_result_rows_take_visible_tab_and_own_row_links(spark):
    pages = frame(spark, [page("race/tour-x/2026/stage-1/result/result", RESULT_PAGE)])
    rows = [tuple(r) for r in X.result_rows(pages).orderBy("row_no").collect()]
    assert rows == [
        (BASE + "race/tour-x/2026/stage-1/result/result", 1, "1", "rider/anna-a"),
        (BASE + "race/tour-x/2026/stage-1/result/result", 2, "DNF", "rider/cees-c"),
    ]


def test_newest_successful_copy_is_used(spark):
    old = RESULT_PAGE.replace("rider/anna-a", "rider/zed-z")
    pages = frame(spark, [
        page("race/tour-x/2026/stage-1-gc", old, T0),
        page("race/tour-x/2026/stage-1-gc", RESULT_PAGE, T1),
        page("race/tour-x/2026/stage-1-gc", "<html>blocked</html>", T1 + dt.timedelta(hours=1), 403),
    ])
    riders = {r["rider_id"] for r in X.result_rows(pages).collect()}
    assert riders == {"rider/anna-a", "rider/cees-c"}


def test_team_time_trial_ranks_count_the_header(spark):
    pages = frame(spark, [page("race/tour-x/2026/stage-1/result/result", TTT_PAGE)])
    rows = sorted((r["rank"], r["rider_id"]) for r in X.team_time_trial_ranks(pages).collect())
    assert rows == [("1", "rider/anna-a"), ("1", "rider/bert-b"), ("2", "rider/cees-c")]
    assert X.result_rows(pages).count() == 0


def test_stage_calendar(spark):
    pages = frame(spark, [page("race/tour-x/2026/route/stages", ROUTE_PAGE)])
    rows = {r["stage_id"]: r.asDict() for r in X.stage_calendar(pages).collect()}
    assert set(rows) == {"race/tour-x/2026/prologue", "race/tour-x/2026/stage-1"}
    pro = rows["race/tour-x/2026/prologue"]
    assert pro["date"] == dt.date(2026, 3, 2) and pro["stage"] is None
    assert pro["stage_name"] == "Prologue" and pro["stage_type"] == "Flat"
    assert pro["distance_km"] == 8.5 and pro["vertical_m"] is None and pro["profile_score"] is None
    one = rows["race/tour-x/2026/stage-1"]
    assert one["stage"] == 1 and one["stage_name"] == "Stage 1 (TTT)" and one["stage_type"] == "p7"
    assert one["departure"] is None and one["arrival"] == "Cc" and one["profile_score"] == 77
    assert (one["event_id"], one["event_year"]) == ("tour-x", 2026)


def test_rosters_quality_and_links(spark):
    pages = frame(spark, [page("race/tour-x/2026/startlist/startlist", ROSTER_PAGE),
                          page("race/tour-x/2026/startlist/startlist-quality", QUALITY_PAGE)])
    roster = sorted(tuple(r) for r in X.race_rosters(pages).collect())
    assert roster == [
        ("tour-x", 2026, "One", "team/one-2026", True, "ANNA A", "rider/anna-a"),
        ("tour-x", 2026, "Two", "team/two-2026", False, "BERT B", "rider/bert-b"),
    ]
    quality = sorted(tuple(r) for r in X.startlist_quality(pages).collect())
    assert quality == [("tour-x", 2026, "rider/anna-a", 12.0, 1.0),
                       ("tour-x", 2026, "rider/bert-b", None, 2.0)]
    links = [tuple(r)[1:] for r in X.page_links(pages, "ridersCont", "rider/").orderBy("pos").collect()]
    assert links == [(0, "rider/anna-a", "ANNA A"), (1, "rider/bert-b", "BERT B"),
                     (2, "rider/other", "x")]


def test_rider_keys_history_and_dates(spark):
    pages = frame(spark, [
        page("rider/anna-a/start", wrap("<input type='hidden' id='riderid' value='42'>")),
        page("rider/bert-b/start", wrap("<p>no key</p>")),
        page("rider.php?id=42&p=results", HISTORY_PAGE),
        page("race/tour-x/2026/stage-1", wrap("<ul class='keyvalueList'><li><div>Date: 4 March 2026"
                                              "</div></li></ul>")),
        page("race/tour-x/2026/prologue", wrap("<ul class='keyvalueList'><li>Date: soon</li></ul>")),
        page("race/tour-x/2026", wrap("<ul class='list keyvalueList'><li><div class='title '>"
                                      "Startdate: </div><div class=' value'>02 March 2026</div>"
                                      "</li></ul>")),
        page("race/tour-y/2025", wrap("<h3>Startdate</h3><p> 9 May 2025 </p>")),
        page("race/tour-z/2024", wrap("<p>nothing</p>")),
    ])
    assert [tuple(r) for r in X.rider_site_keys(pages).collect()] == [("rider/anna-a", "42")]
    hist = sorted(tuple(r) for r in X.rider_history_from_pages(pages).collect())
    assert hist == [("42", dt.date(2025, 6, 1), "GC Alpha", True, 150.5, 1200.0, 40.0, 100.0),
                    ("42", dt.date(2025, 6, 2), "Stage Beta", False, None, None, None, 3.0)]
    dates = dict(tuple(r) for r in X.stage_dates(pages).collect())
    assert dates == {"race/tour-x/2026/stage-1": dt.date(2026, 3, 4),
                     "race/tour-x/2026/prologue": None}
    starts = {r["event_id"]: (r["raw_date"], r["event_date"], r["form_anchor"])
              for r in X.race_start_dates(pages).collect()}
    assert starts == {
        "tour-x": ("02 March 2026", dt.date(2026, 3, 2), dt.date(2026, 3, 2)),
        "tour-y": ("9 May 2025", dt.date(2025, 5, 9), dt.date(2025, 5, 9)),
        "tour-z": ("01 January 2024", dt.date(2024, 1, 1), dt.date(2024, 1, 1)),
    }


def test_page_status(spark):
    pages = frame(spark, [page("a", "<p>1</p>", T0), page("a", "<p>2</p>", T1, 503),
                          page("b", "<p>x</p>", T0, 429), page("c", "<p>y</p>", T0),
                          page("c", "<p>z</p>", T0)])
    status = {r["url"][len(BASE):]: (r["n_fetches"], r["n_ok"], r["last_status"], r["blocked"])
              for r in X.page_fetch_status(pages).collect()}
    assert status == {"a": (2, 1, 503, True), "b": (1, 0, 429, True), "c": (2, 2, 200, False)}
    latest = {r["url"][len(BASE):]: (r["html"], r["n_fetches"])
              for r in X.latest_page_versions(pages).collect()}
    assert latest == {"a": ("<p>1</p>", 2), "c": ("<p>z</p>", 2)}


@pytest.mark.parametrize("year,expected", [(2023, "race/r/2023/stage-2-kom"), (2024, "race/r/2024/kom")])
def test_manifest_final_standings_address(spark, year, expected):
    stages = spark.createDataFrame(
        [("race/r/%d/stage-1" % year, "r", year, 1), ("race/r/%d/stage-2" % year, "r", year, 2),
         ("race/r/%d/prologue" % year, "r", year, None)],
        "stage_id string, event_id string, event_year int, stage int")
    startlist = spark.createDataFrame([("r", dt.date(year, 5, 1), "rider/a")],
                                      "event_id string, event_date date, rider_id string")
    manifest = X.page_manifest(stages, startlist, "https://s.example")
    kom = {r["entity"]: r["url"] for r in manifest.where("kind = 'result' AND category = 'kom'")
           .collect()}
    assert kom["race/r/%d/stage-2" % year] == "https://s.example/" + expected
    assert kom["race/r/%d/prologue" % year].endswith("prologue-kom")
    kinds = {r["kind"] for r in manifest.collect()}
    assert kinds == {"overview", "roster", "quality", "calendar", "stage_date", "result", "rider_key"}
