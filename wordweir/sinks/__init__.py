"""Output sinks: atomically committed Parquet tables, offset stores, previews and external writers."""
