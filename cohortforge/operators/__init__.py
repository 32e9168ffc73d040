"""DataFrame-level steps: validation and dedup, code checks, features, splits,
reports, sketches and the note classifier."""
