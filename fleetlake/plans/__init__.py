"""Named end-to-end queries over a folder of the platform's Parquet tables.

Each query is a function ``(spark, tables_dir) -> DataFrame``; it reads the
tables it needs from ``tables_dir`` and composes sources and operators.
"""
