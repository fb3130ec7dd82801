"""Writers for raw files, Parquet datasets and catalog tables."""
