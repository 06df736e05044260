"""auditlake: audit-log analytics for LLM API gateway traffic on Apache Spark.

The package turns the change feed of a keyed table of gateway calls into a
typed, day-partitioned audit log (plus a rejects table), and offers search,
lookup, reporting and lifecycle jobs over that log as plain
``DataFrame -> DataFrame`` functions.

Layout:

* ``sources``   -- declared schemas, readers and writers of every table.
* ``functions`` -- column expressions (text extraction, literal decoding,
  dates, labels) used by the operators.
* ``operators`` -- DataFrame operators: feed decoding, extraction, ingest,
  search, versions, enrichment and reports.
* ``plans``     -- ready-made jobs that read a folder of tables and run one
  report or pipeline end to end.
* ``streaming`` -- Structured Streaming versions of ingest and of the
  running aggregates.
"""

__version__ = "0.1.0"
