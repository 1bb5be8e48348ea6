"""millstream: factory telemetry analytics on Apache Spark.

Machines publish one JSON reading per event to a topic. millstream files the
messages into an hour-partitioned *bronze* table with Structured Streaming,
cleans and deduplicates them into *silver* (one row per ``event_id``), and keeps
hourly per-machine KPIs in *gold* through idempotent upserts. Around that
medallion pipeline it offers data-quality reports, machine-rule checks,
per-machine time-series analyses and streaming monitors, all expressed as
DataFrame plans that Catalyst optimises.

Subpackages:

* ``functions`` -- column expressions: message decoding, calendar parts, KPI
  aggregates, machine limit rules.
* ``operators`` -- DataFrame -> DataFrame building blocks: cleaning,
  deduplication, upsert algebra, catalogue enrichment, ordered sequences.
* ``sources`` -- reading topics, tables and the machine catalogue; writing and
  upserting partitioned tables.
* ``plans`` -- batch jobs (silver and gold refreshes, backfills) and reports.
* ``streaming`` -- Structured Streaming jobs (bronze ingest, live KPIs,
  deduplication, alerts, sessions, continuous silver upsert).
"""

__version__ = "0.1.0"
