"""Reading stored web pages: newest copies, page kinds and the page pass.

``race_pages`` holds every fetch of every page.  Jobs first keep the newest
successful copy of each page they need (a narrow aggregate on ``url``), then
run the *page pass*: one ``mapInArrow`` that parses each page once with the
standard library and emits raw text rows -- table cells, links, list items.
Everything after that (typing, picking columns by header, joining pages to
races and riders) is ordinary column work in Spark.

URL predicates are applied before the pass so Parquet can skip pages that a
job does not need; the pass itself never sees more than one page at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from gruppetto.sources import html as _html
from gruppetto.sources.html import Element, parse_html

# The page pass ships this module's extractors and the page tree to the Python
# workers by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(_html)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK = 200
# Extracted rows from which the page pass hands them on, so that a task never holds those of many pages.
ROWS_AT_ONCE = 8192
_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string())}
CATEGORIES = ["gc", "points", "kom", "youth"]

# Path of a page: what follows scheme and host.
_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]+/(.*)$"
RACE_PATH = r"^race/([^/]+)/([0-9]{4})"
STAGE_PATH = RACE_PATH + r"/(stage-[0-9]+|prologue)"


def page_path(url: Column | str = "url") -> Column:
    """The part of a page address after scheme and host."""
    c = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(c, _PATH, 1)


def parse_tasks(spark) -> int:
    """Number of tasks the page pass is spread over."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def latest_ok_pages(pages: DataFrame, where: Column | None = None) -> DataFrame:
    """Newest fetch with status 200 of every page, as (url, fetched_at, html).

    When two successful fetches share the newest time, the greater html wins,
    so the choice never depends on row order.  ``where`` narrows the pages
    first (URL predicates reach the Parquet scan).

    The aggregate combines on the map side first, so a page fetched very
    often (or stored many times over) reaches the shuffle as at most one copy
    per input split.  The newest copies are then dealt round-robin over a
    fixed number of tasks for the page pass, because parsing cost follows the
    number of pages rather than their bytes, and adaptive execution would
    otherwise merge small-but-costly partitions into one task.  (A hash
    repartition on url would be dropped as redundant after the aggregate;
    Spark sorts before a round-robin repartition, so retries deal the same
    pages to the same tasks.)
    """
    ok = pages.where(F.col("http_status") == OK)
    if where is not None:
        ok = ok.where(where)
    newest = ok.groupBy("url").agg(F.max(F.struct("fetched_at", "html")).alias("_v"))
    return (newest.select("url", F.col("_v.fetched_at").alias("fetched_at"),
                          F.col("_v.html").alias("html"))
            .repartition(parse_tasks(pages.sparkSession)))


def page_pass(pages: DataFrame, extract: Callable[[Element], Iterable[tuple]],
              schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Parse every page once and emit ``extract``'s rows, each prefixed by url.

    ``schema`` describes the output: ``url`` first, then the columns of the page that
    ``keep`` names, then the fields of the extractor's tuples.  ``extract`` must be a module-level function (or a
    ``functools.partial`` of one) so that it ships to the executors.  The pass
    runs on the partitions it is given; ``latest_ok_pages`` spreads them.
    """
    names, before = schema.fieldNames(), ["url", *keep]
    kinds = [_ARROW_TYPES[field.dataType.simpleString()] for field in schema.fields[len(before):]]

    def found(pages: pa.RecordBatch, at: list[int], rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(kinds)
        return pa.RecordBatch.from_arrays(
            [*pages.take(pa.array(at, pa.int32())).columns,
             *[pa.array(values, kind) for values, kind in zip(columns, kinds)]], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages, at, rows = batch.select(before), [], []
            for i, html in enumerate(batch.column("html")):
                rows.extend(extract(parse_html(html.as_py())))
                at.extend([i] * (len(rows) - len(at)))
                if len(rows) >= ROWS_AT_ONCE:
                    yield found(pages, at, rows)
                    at, rows = [], []
            yield found(pages, at, rows)

    return pages.select("url", "html", *keep).mapInArrow(run, schema)


# -- extractors: Element -> rows of raw text ------------------------------------

def _clean(text: str | None) -> str | None:
    return None if text is None else text.strip()


def _first_link(node: Element, prefix: str = "") -> Element | None:
    for a in node.find_all("a"):
        href = a.get("href")
        if href is not None and href.startswith(prefix):
            return a
    return None


def _row_cells(tr: Element) -> list[Element]:
    return [c for c in tr.elements() if c.tag in ("td", "th")]


def _table_headers(table: Element) -> list[str]:
    head = table.find("thead")
    source = head if head is not None else table
    for tr in source.find_all("tr"):
        cells = _row_cells(tr)
        if cells and all(c.tag == "th" for c in cells):
            return [_clean(c.text()) for c in cells]
    return []


def _body_rows(table: Element) -> list[Element]:
    head = table.find("thead")
    in_head = set() if head is None else {id(tr) for tr in head.find_all("tr")}
    rows = []
    for tr in table.find_all("tr"):
        cells = _row_cells(tr)
        if cells and id(tr) not in in_head and not all(c.tag == "th" for c in cells):
            rows.append(tr)
    return rows


def _cell_row(cells: list[Element]) -> tuple[list, list, list, list]:
    texts, hrefs, link_texts, classes = [], [], [], []
    for c in cells:
        texts.append(_clean(c.text()))
        inner = list(c.descendants())
        a = next((e for e in inner if e.tag == "a" and e.get("href") is not None), None)
        hrefs.append(None if a is None else a.get("href"))
        link_texts.append(None if a is None else _clean(a.text()))
        classes.append(" ".join(cls for e in inner for cls in e.classes))
    return texts, hrefs, link_texts, classes


TABLE_ROW_SCHEMA = StructType([
    StructField("url", StringType()),
    StructField("row_no", IntegerType()),
    StructField("headers", ArrayType(StringType())),
    StructField("cells", ArrayType(StringType())),
    StructField("hrefs", ArrayType(StringType())),
    StructField("link_texts", ArrayType(StringType())),
    StructField("classes", ArrayType(StringType())),
])
CALENDAR_ROW_SCHEMA = StructType([*TABLE_ROW_SCHEMA.fields, StructField("linked", StringType())])


def table_rows(root: Element, cls: str, nth: int) -> list[tuple]:
    """Body rows of the ``nth`` (1-based) table with class ``cls``.

    Each row: row number from 1, the table's header texts, and per cell its
    trimmed text, first link's href and trimmed text, and the classes of the
    elements inside it (space-separated).
    """
    tables = root.find_all("table", cls=cls)
    if len(tables) < nth:
        return []
    table = tables[nth - 1]
    headers = _table_headers(table)
    out = []
    for i, tr in enumerate(_body_rows(table), start=1):
        out.append((i, headers, *_cell_row(_row_cells(tr))))
    return out


def table_rows_pass(pages: DataFrame, cls: str, nth: int) -> DataFrame:
    """(url, row_no, headers, cells, hrefs, link_texts, classes) of a page table."""
    return page_pass(pages, partial(table_rows, cls=cls, nth=nth), TABLE_ROW_SCHEMA)


def calendar_rows(root: Element, cls: str) -> list[tuple]:
    """Rows of the first table with class ``cls``, each followed by the third cell's text
    of the first row in the second table whose second cell has the same link as this row's
    third cell (null if there is none)."""
    linked: dict[str, str | None] = {}
    for _, _, texts, hrefs, _, _ in table_rows(root, cls, 2):
        if len(hrefs) > 1 and hrefs[1] is not None:
            linked.setdefault(hrefs[1], texts[2] if len(texts) > 2 else None)
    return [(*row, linked.get(row[3][2] if len(row[3]) > 2 else None)) for row in table_rows(root, cls, 1)]


def element_value(root: Element, id_: str, attr: str) -> list[tuple]:
    node = root.find(id_=id_)
    if node is None or node.get(attr) is None:
        return []
    return [(node.get(attr),)]


def first_list_item(root: Element, cls: str) -> list[tuple]:
    """Trimmed text of the first li inside the first element with class ``cls``."""
    container = root.find(cls=cls)
    li = None if container is None else container.find("li")
    return [(None if li is None else _clean(li.text()),)]


def result_rows(root: Element) -> list[tuple]:
    """Rows of the results table in the first visible result tab.

    Skips team time trial pages; each row with a ``rider/`` link gives its
    sequence number in the table, the first cell's text and that link, taken
    from the same row.
    """
    if root.find("ul", cls="ttt-results") is not None:
        return []
    tab = next((d for d in root.find_all("div", cls="resTab") if not d.has_class("hide")), None)
    table = None if tab is None else tab.find("table", cls="results")
    if table is None:
        return []
    out = []
    for tr in table.find_all("tr"):
        cells = [c for c in _row_cells(tr) if c.tag == "td"]
        link = _first_link(tr, "rider/")
        if cells and link is not None:
            out.append((len(out) + 1, _clean(cells[0].text()), link.get("href")))
    return out


def team_result_rows(root: Element) -> list[tuple]:
    """(team index from 0, rider href) of every rider row of a team time trial."""
    ul = root.find("ul", cls="ttt-results")
    if ul is None:
        return []
    out = []
    for index, li in enumerate(e for e in ul.elements() if e.tag == "li"):
        for tr in li.find_all("tr"):
            link = _first_link(tr, "rider/")
            if link is not None:
                out.append((index, link.get("href")))
    return out


def ranked_riders(root: Element) -> list[tuple]:
    """(rank text, rider href, whether the rank is a team's) of a results page of
    either kind."""
    return [(rank, rider, False) for _, rank, rider in result_rows(root)] + [
        (str(index), rider, True) for index, rider in team_result_rows(root)]


def scoped_links(root: Element, scope: str, prefix: str) -> list[tuple]:
    """(pos from 0, href, trimmed text) of links under an element of class ``scope``."""
    out = []
    for a in root.find_all("a"):
        href = a.get("href")
        if href is not None and href.startswith(prefix) and a.has_ancestor_class(scope):
            out.append((len(out), href, _clean(a.text())))
    return out


def start_date_text(root: Element, marker: str = "startdate") -> list[tuple]:
    """Raw start date of a race overview page, or null when the page has none.

    The value div of the first list item whose title div mentions the marker;
    else the element after the parent of the first text mentioning it.
    """
    for li in root.find_all("li"):
        title = next((d for d in li.find_all("div", cls="title")
                      if marker in d.text().lower()), None)
        if title is not None:
            value = li.find("div", cls="value")
            if value is not None:
                return [(_clean(value.text()),)]
    for node in root.descendants():
        for child in node.children:
            if isinstance(child, str) and marker in child.lower():
                after = node.next_element()
                if after is not None:
                    return [(_clean(after.text()),)]
                return [(None,)]
    return [(None,)]


def roster_rows(root: Element) -> list[tuple]:
    """(team name, team href, confirmed, rider name, rider href) per rider li."""
    out = []
    for team in root.find_all(cls="ridersCont"):
        items = team.find_all("li")
        if not items:
            continue
        team_link = team.find(cls="team")
        name = None if team_link is None else _clean(team_link.text())
        team_id = None if team_link is None else team_link.get("href")
        badge = team.find("span", cls="confirmed")
        confirmed = badge is not None and badge.has_class("ok")
        for li in items:
            link = li.find("a")
            if link is not None:
                out.append((name, team_id, confirmed, _clean(link.text()), link.get("href")))
    return out



def text_schema(*names: str) -> StructType:
    return StructType([StructField("url", StringType())]
                      + [StructField(n, StringType()) for n in names])


RESULT_ROW_SCHEMA = StructType([StructField("url", StringType()), StructField("seq", IntegerType()),
                                StructField("rank", StringType()),
                                StructField("rider_id", StringType())])
RANKED_RIDER_SCHEMA = StructType([StructField("url", StringType()),
                                  StructField("fetched_at", TimestampType()),
                                  StructField("rank", StringType()),
                                  StructField("rider_id", StringType()),
                                  StructField("of_team", BooleanType())])
TEAM_RESULT_SCHEMA = StructType([StructField("url", StringType()),
                                 StructField("team_index", IntegerType()),
                                 StructField("rider_id", StringType())])
LINK_SCHEMA = StructType([StructField("url", StringType()), StructField("pos", IntegerType()),
                          StructField("href", StringType()), StructField("text", StringType())])
ROSTER_SCHEMA = StructType([StructField("url", StringType()),
                            StructField("team_name", StringType()),
                            StructField("team_id", StringType()),
                            StructField("roster_confirmed", BooleanType()),
                            StructField("rider_name", StringType()),
                            StructField("rider_id", StringType())])
