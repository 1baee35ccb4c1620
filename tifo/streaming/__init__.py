"""Structured Streaming jobs: gate reading ingest, live match scoring, mood
per capture window and the per-venue revenue filter.

Each job reads its table as a file stream with a declared schema, keeps its
progress in a checkpoint folder and can be stopped and restarted; the
``(spark, tables_root)`` functions run the stream over what is available
(``availableNow``) and return the resulting table.
"""
