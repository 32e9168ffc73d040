"""Incremental forms: file ingest, a merge-maintained visits table, and streaming
dedup, note cleaning, audit counts and training rows, all on Spark checkpoints."""
