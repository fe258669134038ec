"""Batch jobs that load positions from API pages through the Bronze, Silver and Gold layers."""
