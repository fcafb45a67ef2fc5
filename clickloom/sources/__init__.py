"""Readers and writers for Parquet tables, JSON Lines feeds, CSV directories and merged tables."""
