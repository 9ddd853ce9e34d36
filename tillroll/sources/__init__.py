"""Readers and writers: Parquet tables, headered CSV files, JDBC targets and clustered layouts."""
