"""Data sources and sinks: feeds, staged batches, Parquet tables and databases."""
