"""Structured Streaming versions of the incremental jobs.

* ``usage.daily_page_users_stream`` keeps the daily distinct users per page
  current while site events arrive, late rows included.
* ``results.results_upsert_stream`` merges result scrapes into the stored
  results, each group replaced whole by its latest scrape.

Both keep their progress in a checkpoint location, so a stopped query
restarts where it left off, and both write through ``foreachBatch`` merges
that replace whole groups, so a batch that is run again after a failure
leaves the same result.
"""
