"""Writers: replay-safe Parquet folders, JDBC tables, catalog tables and broker topics."""
