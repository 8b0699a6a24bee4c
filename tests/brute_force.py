"""Brute-force Python reference implementations of the analyses that SQL cannot express."""

import itertools
import statistics
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable
from types import SimpleNamespace as Reading

import numpy as np

from gaugeflow.functions.instants import HOUR, MINUTE
from gaugeflow.plans.shared_sql import READING_ALERTS_CTE
from tests.comparing import run_sql


def load(data_dir: str, table_expr: str) -> list[Reading]:
    """Load the distinct readings in time order from a table expression over the shared CTEs."""
    table = run_sql(
        f"WITH {READING_ALERTS_CTE} FROM {table_expr} ORDER BY event_time, reading_id",
        data_dir,
    )
    return [Reading(**row) for row in table.to_pylist()]


def group_by(items: Iterable, key: Callable) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def connected_sets(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return set(components.values())


def hourly_medians(readings: list[Reading]) -> dict:
    by_hour = group_by(
        readings, lambda r: r.event_time.replace(minute=0, second=0, microsecond=0)
    )
    return {
        hour: statistics.median_low(r.value for r in rows)
        for hour, rows in by_hour.items()
    }


def hourly_medians_by_location_and_type(readings: list[Reading]):
    """Yield each (location, sensor type) key with its hourly medians per sensor."""
    for group_key, rows in group_by(
        readings, lambda r: (r.location, r.sensor_type)
    ).items():
        yield group_key, {
            sensor_id: hourly_medians(series)
            for sensor_id, series in group_by_sensor(rows).items()
        }


def group_by_sensor(readings: list[Reading]) -> dict[str, list[Reading]]:
    return group_by(readings, lambda r: r.sensor_id)


def expected_incidents(alerts: list[Reading]):
    def iter_edges():
        for i, a in enumerate(alerts):
            for j in range(i + 1, len(alerts)):
                b = alerts[j]
                gap = b.event_time - a.event_time
                if gap > HOUR:
                    break
                is_near = a.location and a.location == b.location and gap <= 10 * MINUTE
                if is_near or (a.sensor_id and a.sensor_id == b.sensor_id):
                    yield i, j

    for component in connected_sets(range(len(alerts)), iter_edges()):
        rows = [alerts[i] for i in sorted(component)]
        sensors, locations = (
            {getattr(r, name) for r in rows} - {None, ""}
            for name in ("sensor_id", "location")
        )
        min_reading_id = min(r.reading_id for r in rows)
        yield (
            min_reading_id,
            rows[0].event_time,
            rows[-1].event_time,
            len(rows),
            len(sensors),
            len(locations),
        )


def smoothed(readings: list[Reading]):
    for rows in group_by_sensor(readings).values():
        ewma = rows[0].value
        for r in rows:
            ewma = 0.2 * r.value + 0.8 * ewma
            yield r.reading_id, r.sensor_id, r.event_time, r.value, ewma


def expected_sigma_clipped_ranges(readings: list[Reading]):
    for sensor_id, rows in group_by_sensor(readings).items():
        inliers, passes = [r.value for r in rows], 0
        while len(set(inliers)) > 1:
            mean, stddev = statistics.mean(inliers), statistics.stdev(inliers)
            within_bounds = [
                value for value in inliers if abs(value - mean) <= 3 * stddev
            ]
            if len(within_bounds) == len(inliers):
                break
            inliers, passes = within_bounds, passes + 1
        stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
        yield (
            sensor_id,
            passes,
            len(inliers),
            len(rows) - len(inliers),
            statistics.mean(inliers),
            stddev,
            min(inliers),
            max(inliers),
        )


def biases(readings: list[Reading]):
    for group_key, sensors in hourly_medians_by_location_and_type(readings):
        if len(sensors) < 2:
            continue
        unknowns = [*sensors, *set().union(*sensors.values())]
        equations = [({sensor_id}, 0.0) for sensor_id in sensors]
        equations += [
            ({sensor_id, hour}, m)
            for sensor_id, medians in sensors.items()
            for hour, m in medians.items()
        ]
        design_matrix = np.array(
            [[unknown in terms for unknown in unknowns] for terms, _ in equations],
            float,
        )
        solution = np.linalg.lstsq(design_matrix, [target for _, target in equations])[
            0
        ]
        for i, (sensor_id, medians) in enumerate(sensors.items()):
            yield *group_key, sensor_id, len(medians), float(solution[i])


def expected_redundant_groups(readings: list[Reading]):
    def is_correlated(a: dict, b: dict) -> bool:
        x, y = (
            [medians[hour] for hour in sorted(a.keys() & b.keys())]
            for medians in (a, b)
        )
        return (
            len(x) >= 24
            and len(set(x)) > 1
            and len(set(y)) > 1
            and statistics.correlation(x, y) >= 0.8
        )

    for group_key, sensors in hourly_medians_by_location_and_type(readings):
        edges = [
            (a, b)
            for a, b in itertools.combinations(sensors, 2)
            if is_correlated(sensors[a], sensors[b])
        ]
        degrees = Counter(itertools.chain(*edges))
        for group in connected_sets(sensors, edges):
            yield from (
                (*group_key, sensor_id, min(group), len(group), degrees[sensor_id])
                for sensor_id in group
            )


def expected_joint_distances(readings: list[Reading]):
    for location, rows in group_by(readings, lambda r: r.location).items():
        by_type = group_by(rows, lambda r: r.sensor_type)
        medians = [
            hourly_medians(by_type[name])
            for name in ("temperature", "humidity", "pressure")
        ]
        hours = sorted(set.intersection(*map(set, medians)))
        points = np.array([[series[hour] for series in medians] for hour in hours])
        if len(hours) < 48 or not np.ptp(points, axis=0).all():
            continue
        if np.linalg.det(np.corrcoef(points.T)) <= 1e-6:
            continue
        for hour, point, centered in zip(
            hours, points, points - points.mean(axis=0), strict=True
        ):
            distance = float(centered @ np.linalg.solve(np.cov(points.T), centered))
            yield location, hour, *point.tolist(), distance, distance > 11.345


def profiles(readings: list[Reading]) -> dict[str, np.ndarray]:
    sensor_profiles = {}
    for sensor_id, rows in group_by_sensor(readings).items():
        buckets = group_by(rows, lambda r: r.event_time.hour // 3)
        medians = np.array(
            [
                statistics.median_low(r.value for r in buckets[i])
                for i in sorted(buckets)
            ]
        )
        if len(medians) == 8 and np.ptp(medians):
            sensor_profiles[sensor_id] = (medians - medians.mean()) / medians.std()
    return sensor_profiles
