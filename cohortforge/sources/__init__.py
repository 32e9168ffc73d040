"""Sources and sinks: exported tables, raw CSV, bronze batches, silver snapshots,
gold versions and SQL catalog registration."""
