"""Ready-made jobs: each reads the tables of a data folder and runs one job end to end.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
table per name (``change_records.parquet``, ``audit_log.parquet``, ...), and
returns a DataFrame. Jobs that write (ingest, migration, export, streams)
write under the shared work folder named by ``spark.checkpoint.dir``.
"""
