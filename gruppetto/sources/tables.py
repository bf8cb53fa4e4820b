"""Readers for the stored tables.

Every table is one Parquet dataset below a root folder (``<root>/<name>.parquet``,
a file or a folder of part files).  Readers stay lazy so that Catalyst pushes
filters and column selections into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RACE_KEY = ["event_id", "event_year"]

TABLES = (
    "race_stages",
    "stage_results",
    "startlist_rows",
    "rider_history",
    "team_entries",
    "race_pages",
    "site_events",
    "point_rules",
    "favorite_overrides",
    "rescraped_results",
    "recrawled_pages",
    "saved_selections",
    "visit_events",
    "past_startlists",
    "group_entries",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table lazily."""
    return spark.read.parquet(table_path(root, name))


def read_parquet_tree(spark: SparkSession, folder: str, glob: str = "*.parquet") -> DataFrame:
    """Read every Parquet file below ``folder``, in any sub-folder."""
    return (spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob).parquet(folder))


def read_union_by_name(spark: SparkSession, paths: list[str], fmt: str = "parquet",
                       **options) -> DataFrame:
    """Stack files whose columns drift, aligning columns by name.

    Each path is scanned on its own, so one file's header never shifts the
    columns of another; columns a file lacks become null.
    """
    frames = [spark.read.format(fmt).options(**options).load(p) for p in paths]
    if not frames:
        raise ValueError("read_union_by_name needs at least one path")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


# Layout of exported team submissions (one JSON object per line).
SUBMISSION_SCHEMA = ("id bigint, event_id string, event_year int, tijdstip string, "
                     "voornaam string, achternaam string, email string, "
                     "rider_ids array<string>, rider_names array<string>")


def read_submissions(spark: SparkSession, path: str) -> DataFrame:
    """Team submissions from a JSON-lines export of the game's database, with
    the pick arrays intact and a fixed schema (no inference)."""
    return spark.read.schema(SUBMISSION_SCHEMA).json(path)


def select_races(df: DataFrame, races: list[tuple], year_column: str = "event_year") -> DataFrame:
    """Rows of the listed ``(event_id, year)`` races only."""
    wanted = F.lit(False)
    for event_id, year in races:
        wanted = wanted | ((F.col("event_id") == F.lit(event_id))
                           & (F.col(year_column) == F.lit(year)))
    return df.where(wanted)


def results_with_race(results: DataFrame) -> DataFrame:
    """Stored result rows with the race year named ``event_year``."""
    return results.withColumnRenamed("year", "event_year")


def startlist_with_race(startlist: DataFrame) -> DataFrame:
    """Stored startlist rows with ``event_year`` taken from ``event_date``."""
    return startlist.withColumn("event_year", F.year("event_date"))
