"""Parquet and message broker sources for messages, offset commits and store snapshots."""
