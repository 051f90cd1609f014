"""Readers and writers for CSV deliveries, Parquet tables, published snapshots and JSON Lines."""
