"""Data sources and sinks: the position API, input directories and the lake's Parquet tables."""
