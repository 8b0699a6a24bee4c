"""Small telemetry tables covering the edge cases that their schemas allow.

All data here, including the corrupted payloads, is synthetic test data.
"""

import itertools
import json
import math
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from gaugeflow import schemas
from gaugeflow.functions.instants import HOUR, MINUTE
from tests.building import ABSENT, create_arrow_table, at, payload

_BASELINES = {
    "temperature": 25.0,
    "humidity": 55.0,
    "pressure": 1010.0,
    "vibration": 15.0,
    "co2": 800.0,
}
_AMPLITUDES = {
    "temperature": 5.0,
    "humidity": 15.0,
    "pressure": 9.0,
    "vibration": 15.0,
    "co2": 90.0,
}
_RULES = [
    ("temperature", 20.0, 30.0),
    ("humidity", 40.0, 70.0),
    ("pressure", 1000.0, 1020.0),
    ("vibration", 0.0, 30.0),
    ("", 25.0, 25.0),
    ("never reported", -1.0, 1.0),
]
_SENSORS = [
    *((f"t-{n}", "temperature", "hall") for n in range(4)),
    ("", "temperature", "hall"),
    ("h-0", "humidity", "hall"),
    ("h-\uff5e", "humidity", "hall"),
    ("h-\U0001f321", "humidity", "hall"),
    ("p-0", "pressure", "hall"),
    ("v-0", "vibration", 'shed "b", 창고'),
    ("v-1", "vibration", 'shed "b", 창고'),
    ("flat", "vibration", 'shed "b", 창고'),
    ("c-0", "co2", ""),
]
_EDGE_CASE_TYPES = [
    None,
    "",
    "Temperature",
    "humidity ",
    "007",
    "a/b=c%",
    "온도",
    "x" * 300,
    "__HIVE_DEFAULT_PARTITION__",
]
_EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -999.0,
    20.0,
    30.0,
    2.675,
    0.125,
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = Random(seed)
    tables = {
        "sensor_readings": (_generate_readings(rng), schemas.READING_SCHEMA),
        "sensor_messages": (_generate_messages(rng), schemas.MESSAGE_SCHEMA),
        "threshold_rules": (_RULES, schemas.RULE_SCHEMA),
        "sensor_registry": (_generate_registry(), schemas.REGISTRY_SCHEMA),
        "sensor_inspections": (_generate_inspections(rng), schemas.INSPECTION_SCHEMA),
        "stored_stats": (_generate_stored_stats(rng), schemas.STATS_SCHEMA),
        "stats_batches": (_stats_batch_rows(rng), schemas.STATS_BATCH_SCHEMA),
        "cluster_snapshots": (_snapshot_rows(rng), schemas.SNAPSHOT_SCHEMA),
        "documents": (_document_rows(), schemas.DOCUMENT_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        shuffled = rng.sample(rows, len(rows))
        pq.write_table(
            create_arrow_table(shuffled, schema), output_dir / f"{name}.parquet"
        )


def _maybe_edge_case(rng: Random, default, edge_cases: list, probability: float = 0.03):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_measurements(rng: Random, start: str, hours: int):
    """Yield (sensor, type, location, value, time) rows, about a third from the first sensor."""
    for sensor_idx, (sensor_id, sensor_type, location) in enumerate(_SENSORS):
        minutes = sorted(
            rng.randrange(0, hours * 60, 5)
            for _ in range(hours * (7 if sensor_idx == 0 else 1))
        )
        value = None
        for step, minute in enumerate(minutes):
            noise = rng.gauss(sensor_idx / 50, 0.2)
            cycle = math.sin(minute / 1440 * math.tau + sensor_idx // 3) + noise
            if value is None or not (
                sensor_id == "flat" or 40 <= step % 200 < 47 + sensor_idx * 3
            ):
                value = round(
                    _BASELINES[sensor_type] + _AMPLITUDES[sensor_type] * cycle, 2
                )
            yield (
                _maybe_edge_case(rng, sensor_id, [None]),
                _maybe_edge_case(rng, sensor_type, _EDGE_CASE_TYPES, 0.02),
                _maybe_edge_case(rng, location, [None, "", "HALL"]),
                value,
                at(start)
                + minute * MINUTE
                + _maybe_edge_case(rng, timedelta(), [timedelta.resolution]),
            )


def _generate_readings(rng: Random) -> list[tuple]:
    edge_case_times = [None, at("1970-01-01T00:10"), at("1969-12-31T23:50:00.5")]
    measurements = list(_generate_measurements(rng, "2025-03-03T00:00", 160))
    ids = rng.sample(range(-1000, 100_000), len(measurements))
    rows = [
        (
            reading_id,
            *sensor,
            _maybe_edge_case(rng, value, _EDGE_CASE_VALUES),
            _maybe_edge_case(rng, "unit", [None, "", "fahrenheit"]),
            _maybe_edge_case(rng, event_time, edge_case_times, 0.01),
        )
        for reading_id, (*sensor, value, event_time) in zip(
            ids, measurements, strict=True
        )
    ]
    null_sensor_rows = [
        (-2000 - n, None, "temperature", "", 99.0, None, at("2025-03-04T00:00"))
        for n in range(2)
    ]
    return [*rows, *null_sensor_rows, *rng.sample(rows, 100)]


def _generate_messages(rng: Random) -> list[tuple]:
    malformed_payloads = [
        None,
        b"",
        b"null",
        b"17",
        b"[]",
        b"{}",
        b"\xc3(",
        payload()[:-9],
        payload() + b" x",
        payload() * 2,
    ]
    offsets = {partition: rng.randrange(50) for partition in range(3)}
    rows = []
    measurements = sorted(
        _generate_measurements(rng, "2025-03-11T20:00", 60), key=lambda row: row[-1]
    )
    for sensor_id, sensor_type, location, value, event_time in measurements:
        timestamp_variants = [
            event_time.isoformat(),
            f"{event_time.isoformat()}Z",
            f"{(event_time + 9 * HOUR).isoformat()}+09:00",
        ]
        edge_case_times = [
            None,
            "",
            "10:30:00",
            "1741618852329",
            "2025-02-30T00:00:00Z",
            "1969-12-31T23:59:59.5Z",
        ]
        body = payload(
            sensor_id=sensor_id,
            sensor_type=sensor_type,
            location=location,
            value=_maybe_edge_case(
                rng,
                value,
                [
                    ABSENT,
                    None,
                    str(value),
                    "1d",
                    "2.5 unit",
                    "2.5 m",
                    "NaN",
                    True,
                    [1],
                    {},
                    -999,
                ],
                0.08,
            ),
            unit=_maybe_edge_case(rng, "unit", [ABSENT, ""]),
            timestamp=_maybe_edge_case(
                rng, rng.choice(timestamp_variants), edge_case_times
            ),
        )
        for _ in range(_maybe_edge_case(rng, 1, [2, 3], 0.05)):
            partition = rng.choice([0, 0, 1, 2])
            offsets[partition] += _maybe_edge_case(rng, 1, [2, 9])
            delay = _maybe_edge_case(
                rng, timedelta(), [15 * MINUTE, HOUR, 30 * HOUR, -MINUTE], 0.1
            )
            key = None if sensor_id is None else sensor_id.encode()
            rows.append(
                (
                    "sensor-raw",
                    partition,
                    offsets[partition],
                    event_time + delay,
                    key,
                    _maybe_edge_case(rng, body, malformed_payloads),
                )
            )
    return [*rows, ("sensor-raw", 9, 4, at("2025-03-12T10:30"), None, None)]


def _generate_registry() -> list[tuple]:
    intervals = itertools.cycle([300, None, 0, -5, 3600, 2**62])
    registered = [(*sensor, "unit", next(intervals)) for sensor in _SENSORS[:-3]]
    return [
        *registered,
        ("v-1", "vibration", "elsewhere", None, 60),
        ("mute", None, None, None, None),
    ]


def _generate_inspections(rng: Random) -> list[tuple]:
    sensor_ids = [sensor[0] for sensor in _SENSORS] + ["mute"]
    return [
        (
            n,
            rng.choice(sensor_ids),
            date(2025, 3, rng.randint(3, 9)),
            rng.choice([True, False, None]),
        )
        for n in range(120)
    ]


def _generate_stats_run(rng: Random, processed_at: str) -> list[tuple]:
    """Generate one run's rows, with unique keys from a key space small enough that runs overlap."""
    window_starts = [
        at("2025-03-07T23:00") + hours * HOUR for hours in (0, 12, 13, 14, 30)
    ]
    keys = list(
        itertools.product(
            window_starts, [None, "t-1"], ["temperature", *_EDGE_CASE_TYPES], [None, ""]
        )
    )
    rows = []
    for start, *sensor in rng.sample(keys, 90):
        metrics = [
            _maybe_edge_case(rng, default, _EDGE_CASE_VALUES[:4], 0.1)
            for default in (rng.choice([24.5, 25.0]), 20.0, 31.0, 1.5)
        ]
        rows.append(
            (
                start,
                start + HOUR,
                *sensor,
                *metrics,
                rng.choice([1, 6]),
                at(processed_at),
            )
        )
    return rows


def _generate_stored_stats(rng: Random) -> list[tuple]:
    return _generate_stats_run(rng, "2025-03-09T12:00") + _generate_stats_run(
        rng, "2025-03-09T13:00"
    )


def _stats_batch_rows(rng: Random) -> list[tuple]:
    batch_times = {
        2: "2025-03-10T09:00",
        3: "2025-03-10T12:30",
        2**40: "2025-03-10T15:00",
    }
    return [
        (batch_id, *row, None if batch_id == 2 else rng.choice([None, "", "celsius"]))
        for batch_id, processed_at in batch_times.items()
        for row in _generate_stats_run(rng, processed_at)
    ]


def _snapshot_rows(rng: Random) -> list[tuple]:
    def inject_missing_values(fields: dict) -> dict:
        mutated = {
            name: _maybe_edge_case(rng, value, [None, ABSENT], 0.06)
            for name, value in fields.items()
        }
        return {name: value for name, value in mutated.items() if value is not ABSENT}

    def generate_worker(worker_idx: int) -> dict | None:
        state = _maybe_edge_case(rng, "ALIVE", ["DEAD", "alive"], 0.1)
        fields = {
            "id": f"w-{worker_idx}",
            "host": "n",
            "port": 1,
            "cores": 4,
            "memory": 8,
            "state": state,
        }
        return _maybe_edge_case(rng, inject_missing_values(fields), [None])

    def generate_app() -> dict:
        fields = {
            "id": f"a-{rng.randrange(5)}",
            "name": rng.choice(["집계", ""]),
            "cores": rng.randrange(9),
        }
        run_status = {
            "state": rng.choice(["RUNNING", "WAITING"]),
            "starttime": rng.choice([0, -1, 1741503600999]),
        }
        return inject_missing_values(
            {**fields, **run_status, "memoryperslave": 1024, "extra": {"id": 1}}
        )

    rows = []
    for snapshot_id in range(150):
        totals = {
            "status": "ALIVE",
            "cores": rng.choice([0, 8]),
            "coresused": 2,
            "memory": 64,
            "memoryused": 8,
        }
        array_fields = {
            "workers": [
                generate_worker(worker_idx)
                for worker_idx in (0, 1, 2, 1)[: rng.randint(2, 4)]
            ],
            "activeapps": [generate_app() for _ in range(rng.randrange(4))],
            "completedapps": [generate_app() for _ in range(rng.randrange(3))],
        }
        body = json.dumps(inject_missing_values(totals | array_fields))
        body = _maybe_edge_case(
            rng, body, [None, "", "<html>", "[]", "{}", body[:-1], body + "}"], 0.1
        )
        captured_at = at("2025-03-09T05:00") + rng.randrange(40) * 5 * MINUTE
        rows.append(
            (snapshot_id, rng.choice(["busy", "busy", "busy", ""]), captured_at, body)
        )
    return [*rows, (999, "down", at("2025-03-09T05:00"), None)]


def _document_rows() -> list[tuple]:
    texts = [
        None,
        "",
        "\n",
        "\ufeffPump pump\r\nVALVE\x0bvalve,\x0creal-time\n",
        "no\u00a0break ÄÖ\tstraße\ra",
    ]
    repeated_words = " ".join(f"w{n} " * (n // 3) for n in range(30))
    return list(enumerate([*texts, texts[-1], repeated_words]))
