"""Trace a line's route paths from its traffic, aggregated by grid cell and heading.

Positions and headings are complex numbers, east + north * 1j.
"""

import heapq
import itertools
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Side length of the grid cells used to aggregate a line's traffic, and the spacing of a shape's points.
CELL_SIZE_M = 60.0

# Minimum share of the weighted median traffic for a flow to be on the route; excludes detours and bad GPS fixes.
_ROUTE_SHARE = 0.2
_MIN_PART_M = 500.0
# Hops of up to this many cells bridge gaps in sparse data.
_MAX_HOP_CELLS = 3
# A closed path is a pair of one-way streets, not a loop, if its area is below this share of its length squared.
_MIN_LOOP_AREA_RATIO = 0.03


class Flow(NamedTuple):
    """Traffic through one grid cell with a similar heading: its centroid, unit heading and total metres driven."""

    place: complex
    heading: complex
    metres: float


def _cosine_similarity(a: complex, b: complex) -> float:
    return (a * b.conjugate()).real / (abs(a * b) or 1)


class _FlowIndex:
    """Spatial index of flows, keyed by grid cell."""

    def __init__(self, flows: Iterable[Flow] = ()) -> None:
        self._by_square: dict[tuple[int, int], list[Flow]] = defaultdict(list)
        self.add(flows)

    def add(self, flows: Iterable[Flow]) -> None:
        for flow in flows:
            self._by_square[
                flow.place.real // CELL_SIZE_M, flow.place.imag // CELL_SIZE_M
            ].append(flow)

    def around(self, position: complex, radius_cells: int) -> Iterator[Flow]:
        x = position.real // CELL_SIZE_M
        y = position.imag // CELL_SIZE_M
        for dx, dy in itertools.product(
            range(-radius_cells, radius_cells + 1), repeat=2
        ):
            yield from self._by_square.get((x + dx, y + dy), ())

    def pooled(self, flow: Flow) -> Flow:
        """Merge all flows with a similar heading within one cell width of ``flow``, regardless of cell boundaries."""
        nearby = self.around(flow.place, 1)
        nearby = [
            f
            for f in nearby
            if abs(f.place - flow.place) <= CELL_SIZE_M
            and _cosine_similarity(f.heading, flow.heading) > 0.5
        ]
        metres = sum(f.metres for f in nearby)
        heading = sum(f.heading * f.metres for f in nearby)
        return Flow(
            sum(f.place * f.metres for f in nearby) / metres,
            heading / abs(heading),
            metres,
        )


def _is_successor(source: Flow, target: Flow) -> bool:
    """Return whether ``target`` continues from ``source``.

    Steps between positions cut corners, so even a sharp bend appears as a series of small heading changes.
    """
    hop = target.place - source.place
    return (
        _cosine_similarity(source.heading, target.heading) > 0.4
        and _cosine_similarity(hop, source.heading + target.heading) > 0.6
    )


def _find_busiest_path(
    index: _FlowIndex, candidates: Container[Flow], start: Flow, forward: bool
) -> list[Flow]:
    """Find the busiest path from ``start`` to the farthest reachable candidate using Dijkstra's algorithm.

    Searches with the traffic if ``forward`` is true, otherwise against it. The path is returned farthest flow first.
    """
    parents = {}
    distances = {}
    tiebreaker = itertools.count()
    queue = [(0.0, next(tiebreaker), 0.0, start, start)]
    while queue:
        cost, _, distance, flow, parent = heapq.heappop(queue)
        if flow in parents:
            continue
        parents[flow], distances[flow] = parent, distance
        for neighbour in index.around(flow.place, _MAX_HOP_CELLS):
            if (
                neighbour in candidates
                and neighbour not in parents
                and (
                    _is_successor(flow, neighbour)
                    if forward
                    else _is_successor(neighbour, flow)
                )
            ):
                hop = abs(neighbour.place - flow.place)
                # Squaring favours short hops, and the lower bound keeps the path from zigzagging within a cell.
                step_cost = max(hop, CELL_SIZE_M) ** 2 / neighbour.metres
                heapq.heappush(
                    queue,
                    (
                        cost + step_cost,
                        next(tiebreaker),
                        distance + hop,
                        neighbour,
                        flow,
                    ),
                )
    path = [max(distances, key=distances.get)]
    while path[-1] != start:
        path.append(parents[path[-1]])
    return path


def _places(way: list[Flow]) -> np.ndarray:
    return np.array([flow.place for flow in way])


def cumulative_distances(way: list[Flow]) -> np.ndarray:
    """Return the cumulative distance in metres at each point of a path."""
    return np.abs(np.diff(_places(way), prepend=way[0].place)).cumsum()


def _extract_paths(flows: list[Flow]) -> Iterator[list[Flow]]:
    """Greedily extract the longest path through the busiest remaining flow until no high-traffic flows remain."""
    flow_pairs = sorted(
        zip(flows, map(_FlowIndex(flows).pooled, flows)),
        key=lambda pair: pair[1].metres,
    )
    cumulative_metres = np.cumsum([flow.metres for flow, _ in flow_pairs])
    weighted_median = flow_pairs[
        np.searchsorted(cumulative_metres, cumulative_metres[-1] / 2)
    ][1].metres
    candidates = dict.fromkeys(
        pooled
        for _, pooled in flow_pairs
        if pooled.metres >= _ROUTE_SHARE * weighted_median
    )
    index = _FlowIndex(candidates)
    while candidates:
        busiest = next(reversed(candidates))
        end = _find_busiest_path(index, candidates, busiest, forward=True)[0]
        path = _find_busiest_path(index, candidates, end, forward=False)
        for point in path:
            for neighbour in index.around(point.place, 2):
                if _cosine_similarity(neighbour.heading, point.heading) > 0.3:
                    candidates.pop(neighbour, None)
        if cumulative_distances(path)[-1] >= _MIN_PART_M:
            yield path


def _signed_area(way: list[Flow]) -> float:
    """Return the signed area enclosed by a path (positive if anticlockwise), or 0 if the path is not closed."""
    points = _places(way) - way[0].place
    return (
        (points[:-1].conjugate() * points[1:]).imag.sum() / 2
        if abs(points[-1]) <= 2 * _MAX_HOP_CELLS * CELL_SIZE_M
        else 0.0
    )


def _split_at_terminals(way: list[Flow]) -> list[list[Flow]]:
    """Split an out-and-back path along different streets in two, at the points that are farthest apart."""
    if (
        not 0
        < abs(_signed_area(way))
        < _MIN_LOOP_AREA_RATIO * cumulative_distances(way)[-1] ** 2
    ):
        return [way]
    points = _places(way)
    terminal_idx = np.abs(points - points.mean()).argmax()
    first, last = sorted([terminal_idx, np.abs(points - points[terminal_idx]).argmax()])
    return [way[first : last + 1], way[last:] + way[: first + 1]]


def trace_directed_paths(flows: list[Flow]) -> Iterator[tuple[int, list[Flow]]]:
    """Yield ``(direction, path)`` for each path of a line, longest first.

    The longest path is direction 0 if it heads east. Loops are 0 if anticlockwise and 1 if clockwise. Two paths that
    share their terminals get opposite directions. A branch inherits the direction of the path it leaves or joins. Any
    other path is labelled by comparing its overall heading with that of the longest path.
    """
    paths = sorted(
        itertools.chain.from_iterable(map(_split_at_terminals, _extract_paths(flows))),
        key=len,
        reverse=True,
    )
    traced_index, direction_by_flow = _FlowIndex(), {}
    for path in paths:
        axis = paths[0][-1].place - paths[0][0].place
        eastward = axis if axis.real >= 0 else -axis
        junctions = [
            (
                _cosine_similarity(point.heading, endpoint.heading),
                direction_by_flow[point],
            )
            for endpoint in (path[0], path[-1])
            for point in traced_index.around(endpoint.place, _MAX_HOP_CELLS + 1)
        ]
        alignment, junction_direction = max(junctions, default=(0, 0))
        if area := _signed_area(path):
            direction = int(area < 0)
        elif path[0] in direction_by_flow and path[-1] in direction_by_flow:
            direction = 1 - direction_by_flow[path[0]]
        else:
            direction = (
                junction_direction
                if alignment > 0.3
                else int(
                    _cosine_similarity(path[-1].place - path[0].place, eastward) < 0
                )
            )
        traced_index.add(path)
        direction_by_flow |= dict.fromkeys(path, direction)
        yield direction, path
