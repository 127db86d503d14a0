"""Writers: Parquet (plain and partitioned), Delta, CSV, JSON Lines and API records."""
