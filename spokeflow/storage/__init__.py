"""Storage layer: keyed Parquet tables, the model registry and shared scratch space."""
