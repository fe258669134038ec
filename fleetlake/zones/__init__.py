"""Spatial traffic analysis: speed, congestion and movement on a grid of zones."""

CELL_COLUMNS = ["cell_lat", "cell_lon"]
