"""Readers and decoders: broker records, staged files and tenant policies."""
