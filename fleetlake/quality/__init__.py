"""Data quality reports for the feed: missing, late and duplicate data, drift, and their sources."""
