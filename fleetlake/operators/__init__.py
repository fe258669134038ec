"""Reusable DataFrame operators that keep per-task work bounded regardless of key skew."""
