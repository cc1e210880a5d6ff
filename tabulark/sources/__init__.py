"""Readers and writers: Parquet tables by name, headerless CSV, raw extract
lines, and JDBC tables."""
