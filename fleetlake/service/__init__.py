"""Service metrics for bus lines, computed from positions and compared with the stops and timetable."""
