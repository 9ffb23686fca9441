"""Readers for Parquet tables, Avro files, delimited exports and log directory trees."""
