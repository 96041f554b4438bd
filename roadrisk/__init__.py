"""Road-safety analytics and geofencing on Apache Spark.

The package turns raw GPS ping records into per-sensor zone ENTER/LEFT events
(batch and Structured Streaming), merges and cleans accident feeds, and ranks
places by accident count and injury severity.  Every job is a DataFrame plan:
Catalyst and adaptive execution pick the physical strategy.

Layout:

* ``sources``   - readers for the stored tables, ping decoding, the zone file,
  accident feeds, workbook/CSV ingest and event sinks.
* ``functions`` - column expressions (grid cells, text repair, time parsing,
  percentage labels).
* ``operators`` - reusable DataFrame-to-DataFrame steps (zone transitions,
  casualty counts, top-k, connected components, visits).
* ``plans``     - the jobs and reports, each a function of
  ``(spark, data_dir)`` that reads the tables of one folder.
* ``streaming`` - the streaming geofence job and streaming dashboards.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
