"""Relational building blocks: admission, upserts, reports and analytics."""
