"""Column-level helpers: JSON line handling, tolerant casts and time buckets."""
