"""Readers and writers: landing lines, the stored table, JSON Lines and Parquet."""
