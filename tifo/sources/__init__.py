"""Readers, feed parsers, ingest and export jobs, and model bundles."""
