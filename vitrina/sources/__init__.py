"""Readers and writers: delimited text, remote (JDBC) tables and Parquet sources."""
