"""Storage layer: the raw zone, versioned Parquet snapshots and catalog tables."""
