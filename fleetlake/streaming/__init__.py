"""Structured Streaming jobs: tenant window reports, the admission ledger,
incremental file ingest and message ingest."""
