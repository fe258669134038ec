"""Trajectory analysis of time-ordered vehicle positions."""
