"""Connectors: the Parquet table store, raw CSV files, exports and JDBC."""
