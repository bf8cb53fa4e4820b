"""Sources and sinks: stored tables, event shards, race-partitioned outputs."""

from gruppetto.sources.tables import (
    RACE_KEY,
    TABLES,
    read_parquet_tree,
    read_submissions,
    read_table,
    read_union_by_name,
    results_with_race,
    select_races,
    startlist_with_race,
    table_path,
)

__all__ = [
    "RACE_KEY",
    "TABLES",
    "read_parquet_tree",
    "read_submissions",
    "read_table",
    "read_union_by_name",
    "results_with_race",
    "select_races",
    "startlist_with_race",
    "table_path",
]
