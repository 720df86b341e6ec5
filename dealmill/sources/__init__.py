"""Readers and writers for Parquet tables, CSV extracts, SQL databases and published outputs."""
