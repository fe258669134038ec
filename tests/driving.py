"""Simulated bus tracks along known routes, for checking job output against ground truth.

All buses and position reports are synthetic.
"""

import math
import random
from datetime import timedelta
from itertools import cycle, pairwise

from tests.samples import position, offset_to_coordinates


def simulate_bus_positions(
    vehicle,
    waypoints,
    start,
    reports,
    cruise_kmh=25.0,
    every_s=30,
    noise_m=5.0,
    one_way=False,
    **overrides,
):
    """Simulate positions of a bus driving back and forth along ``waypoints``, given as metres east + north * 1j.

    With ``one_way``, the bus loops from the last waypoint to the first instead of turning back.
    Speed oscillates around ``cruise_kmh`` and GPS fixes have Gaussian noise. The output is deterministic.
    """
    rng = random.Random(f"{vehicle} {waypoints} {start}")
    legs = cycle(
        pairwise([*waypoints, *(waypoints[:1] if one_way else waypoints[-2::-1])])
    )
    (origin, target), leg_offset_m, phase = next(legs), 0.0, rng.uniform(0, math.tau)
    rows = []
    for index in range(reports):
        while leg_offset_m > abs(target - origin):
            leg_offset_m -= abs(target - origin)
            origin, target = next(legs)
        direction = (target - origin) / abs(target - origin)
        gps_fix = (
            origin
            + leg_offset_m * direction
            + complex(rng.gauss(0, noise_m), rng.gauss(0, noise_m))
        )
        speed = round(cruise_kmh * (1 + 0.3 * math.sin(phase + index / 3)), 1)
        event_time = start + timedelta(seconds=index * every_s)
        motion = {
            "velocidade": speed,
            "direcao": math.degrees(math.atan2(direction.real, direction.imag)) % 360,
        }
        rows.append(
            position(
                vehicle,
                event_time,
                event_time + timedelta(minutes=1),
                **offset_to_coordinates(gps_fix.real, gps_fix.imag),
                **motion,
            )
        )
        leg_offset_m += speed / 3.6 * every_s
    return [row | overrides for row in rows]
