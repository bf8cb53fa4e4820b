"""Selection files saved line by line, each with a header and column layout of its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gruppetto.functions import iso_instant, trim_all

FILE_NAME = r"^selections_(.+)_([0-9]+)\.csv$"
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def csv_fields(line: Column, columns: int) -> Column:
    """The first ``columns`` fields of a CSV line, trimmed; missing and blank ones are null."""
    parsed = F.from_csv(line, ", ".join(f"f{i} string" for i in range(columns)), CSV_OPTIONS)
    return F.transform(F.array(*[parsed[f"f{i}"] for i in range(columns)]), _filled)


def _filled(text: Column) -> Column:
    trimmed = trim_all(text)
    return F.when(F.length(trimmed) > 0, trimmed)


def _whole_number(text: Column, kind: str) -> Column:
    """A number such as 41 or 41.0, null for other text."""
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.regexp_replace(text, r"\..*", "").try_cast(kind))


def import_saved_selections(saved: DataFrame) -> DataFrame:
    """One typed row for every line below a file's header that isn't blank.

    ``saved`` holds files line by line (``file_name, line_no, line``).  Fields go by the names in
    their file's header, in any order; missing ones are null and surplus ones ignored.  The race comes
    from the file name where its fields are null.  Text unfit for a column's type gives null.
    """
    headers = saved.where("line_no = 1").select("file_name", F.col("line").alias("header"))
    widest = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    rows = (saved.where("line_no > 1").where(F.length(trim_all("line")) > 0).join(headers, "file_name", "left")
            .select("file_name", "line_no", csv_fields(F.col("line"), widest).alias("fields"),
                    csv_fields(F.col("header"), widest).alias("names")))

    def field(name: str) -> Column:
        return F.get("fields", F.coalesce(F.array_position("names", name), F.lit(0)).cast("int") - 1)

    def of_name(part: int) -> Column:
        return F.when(F.col("file_name").rlike(FILE_NAME), F.regexp_extract("file_name", FILE_NAME, part))

    active = F.lower(field("active"))
    return rows.select(
        "file_name", "line_no", F.coalesce(field("event_id"), of_name(1)).alias("event_id"),
        F.coalesce(_whole_number(field("event_year"), "int"), of_name(2).try_cast("int")).alias("event_year"),
        _whole_number(field("id"), "bigint").alias("id"), field("participant").alias("participant"),
        iso_instant(field("tijdstip")).alias("tijdstip"),
        *[field(c).alias(c) for c in ("voornaam", "achternaam", "email", "rider_id", "rider_name")],
        F.when(active == "true", True).when(active == "false", False).alias("active"))
