"""gruppetto: Spark jobs for a fantasy game played on multi-stage bicycle races.

The package turns stored web pages into rosters, calendars and results, merges
repeated result scrapes without losing groups, rates riders into price tiers,
scores entrants' picks into running leaderboards and summarises the game
site's usage events.  Every job is a DataFrame transformation that handles all
races at once; races are keyed by ``(event_id, event_year)``.

Layout:

* ``sources``   - readers for the stored tables and event shards, and sinks
  that replace only the races or result groups a run produced.
* ``functions`` - column expressions: number and date parsing, code maps, URLs.
* ``operators`` - DataFrame-to-DataFrame building blocks, grouped by area.
* ``plans``     - the registered queries: ``(spark, root) -> DataFrame``, each
  reading the tables it needs below ``root``; reference SQL sits beside them.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
