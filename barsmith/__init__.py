"""barsmith: one-minute stock bar analytics as Spark DataFrame jobs.

Modules:

- ``functions``: column expressions (minute grid, time zones, report text).
- ``sources``: readers and ingestion of stored bars, vendor payloads, CSV
  uploads, the watchlist, market snapshots and JDBC tables.
- ``operators``: indicator windows, as-of snapshots, reports, activity and
  data-quality jobs.
- ``plans``: sinks and whole jobs (daily run, backfill, per-ticker output).
- ``streaming``: Structured Streaming versions of the enrichment and ingest.
"""

__version__ = "0.1.0"
