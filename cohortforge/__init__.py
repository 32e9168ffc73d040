"""cohortforge: turn raw health-record exports into versioned, machine-learning-ready
datasets with Spark.

Layers: exported CSV lands as dated bronze Parquet batches with lineage;
silver validates required fields and diagnosis codes, keeps the latest
version of each visit and cleans note text; gold joins patient age, label
sets and notes into a training set with a stable hash-based split.
"""
