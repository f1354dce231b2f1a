"""fleetlake: multi-tenant sensor and trace ingestion and analytics on Spark.

The library is a set of ``DataFrame -> DataFrame`` building blocks plus a few
jobs that write tables:

* ``sources``    decode broker records and staged files into typed rows
* ``functions``  column expressions shared by the sources and operators
* ``operators``  admission, keyed upserts, window reports, history analytics,
                 ingest metrics and data-quality checks
* ``streaming``  Structured Streaming jobs (window reports, admission ledger,
                 incremental file ingest, message ingest)
* ``plans``      named end-to-end queries that read a folder of tables
"""

__all__ = ["session", "tables"]
