"""farestream: a Spark-native pipeline for timestamped, geolocated trip events.

The package turns trip rows into topic messages, ingests the topic into a
day-partitioned Parquet lake with checkpointed restarts, and consolidates the
lake into daily statistics.  Everything is expressed with DataFrame operators
and Structured Streaming so that Catalyst and the cluster do the heavy work.

Sub-packages:

- ``functions``: column expressions (time parsing, JSON payloads, geometry,
  validity rules).
- ``operators``: ``DataFrame -> DataFrame`` building blocks shared by batch and
  streaming plans (filters, zero fill, aggregates, batch numbering, dedupe).
- ``sources``: readers and writers (CSV, the Parquet lake, topics, nanosecond
  Parquet files).
- ``streaming``: Structured Streaming jobs (ingest, running aggregates,
  keyed dedupe).
- ``plans``: ready-made jobs that read the trip tables and return a result.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
