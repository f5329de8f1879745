"""Jobs: each public function takes ``(spark, tables_dir)`` and returns the
result DataFrame of one report, table build or pipeline run.

* ``stations``: silver and gold rules, verification reports, latest state.
* ``station_sequences``: spells, transitions, time in status, turnover,
  attribute history and reporting sessions per station.
* ``station_analytics``: hourly and sliding views, network timeline, data
  quality, sketches, spelling variants and feed reports.
* ``spatial``: nearest stocked station, walking-distance clusters, service
  zones and the emptiness forecast.
* ``weather``: weather silver and summaries, broker message parsing,
  quarantine, export and late-drop counts.
* ``upkeep``: compaction, Z-order, file statistics, schema checks and
  evolution, upserts and date-partitioned silver.

Modules ending in ``_sql`` hold DuckDB statements that state the results of
the jobs beside them; the tests compare the two.
"""
