"""A small fleet dataset covering edge-case rows. All data, including the malformed CSV text, is synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from volute.schema import SENSORS

LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us")
SCHEMAS = {
    "sensor_readings": {"reading_id": LONG, "pump_id": LONG, "ts": TIME}
    | dict.fromkeys(SENSORS, DOUBLE)
    | {"machine_status": TEXT, "received_at": TIME},
    "export_lines": {
        "file_id": LONG,
        "line_no": LONG,
        "pump_id": LONG,
        "raw_line": TEXT,
    },
    "prediction_log": {"prediction_id": LONG, "reading_id": LONG, "model_name": TEXT}
    | {"score": DOUBLE, "scored_at": TIME},
    "pumps": {"pump_id": LONG, "site": TEXT, "pump_type": TEXT},
    "saved_models": {
        "model_id": LONG,
        "saved_at": TIME,
        "max_depth": INT,
        "n_estimators": INT,
    }
    | {"learning_rate": DOUBLE, "scale_pos_weight": INT},
    "model_features": {"model_id": LONG, "feature": TEXT}
    | dict.fromkeys(
        ("train_mean", "train_std", "center", "loading_1", "loading_2", "loading_3"),
        DOUBLE,
    ),
    "model_nodes": {"model_id": LONG, "tree_no": LONG, "node_no": LONG, "split_pc": INT}
    | {"threshold": DOUBLE, "leaf_value": DOUBLE},
}

EDGE_CASE_STATUSES = (None, "", "BROKEN ", "Prüflauf", "😀")

# Shortly before daylight saving time starts in the test session's time zone.
START = datetime(2025, 3, 9, 1, 0)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write every input table as Parquet from dict or tuple rows. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        rows = [
            row if isinstance(row, dict) else dict(zip(columns, row))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_reading(
    reading_id: int,
    seconds: float | None,
    status: str | None = "NORMAL",
    pump_id: int = 1,
    **values,
) -> dict:
    """Build a reading timestamped ``seconds`` after ``START``, with no ingestion delay."""
    ts = None if seconds is None else START + timedelta(seconds=seconds)
    keys = {"reading_id": reading_id, "pump_id": pump_id, "ts": ts}
    return keys | values | {"machine_status": status, "received_at": ts or START}


def build_all_tables() -> dict[str, list]:
    """Generate the rows of every fleet table, keyed by table name."""
    rng = random.Random(7)
    readings = _readings(rng)
    return {
        "sensor_readings": readings,
        "export_lines": _generate_export_lines(rng),
        "prediction_log": _generate_prediction_log(rng, readings),
        "pumps": [
            (1, "North", "axial"),
            (2, " north", None),
            (3, None, "axial"),
            (5, "ALL", "ALL"),
            (9, "East", ""),
        ],
        **_models(rng),
    }


def _readings(rng: random.Random) -> list[dict]:
    seconds_by_pump = {
        1: [60 * n for n in range(120)]
        + [7200.000001] * 90
        + [7300 + 0.7 * n for n in range(60)],
        2: [300 * n + 86_400 * 25 * (n // 30) for n in range(100)],
        3: [50],
        4: [600 * n for n in range(41)],
        5: [None] * 3,
    }
    ids = rng.sample(range(-50, 5_000), sum(map(len, seconds_by_pump.values())))
    rows, status = [], "BROKEN"
    for pump_id, offsets in seconds_by_pump.items():
        for index, seconds in enumerate(offsets):
            if rng.random() < 0.3:
                status = rng.choice(
                    ["NORMAL"] * 6
                    + ["BROKEN"] * 3
                    + ["RECOVERING", *EDGE_CASE_STATUSES]
                )
            values = {
                s: rng.gauss(10 * n, 1) + 4 * (status == "BROKEN") * (n % 3)
                for n, s in enumerate(SENSORS)
            }
            for sensor in rng.sample(SENSORS, 3):
                values[sensor] = rng.choice([None, math.nan, math.inf, -math.inf])
            values |= {"sensor_10": 0.1, "sensor_13": None}
            if 20 <= index < 200:
                values["sensor_02"] = None
            if index < 15 or pump_id == 4:
                values["sensor_03"] = math.nan
            values["sensor_16"] = None if len(rows) % 2 else 400.0 + index
            values["sensor_17"] = values["sensor_16"] if rows else None
            if len(rows) % 50 == 49:
                values = dict.fromkeys(SENSORS)
            row = make_reading(ids.pop(), seconds, status, pump_id, **values)
            row["received_at"] += timedelta(
                seconds=rng.choice([0] * 12 + [-30, 3600, 3600.000001, 86_400 * 30])
            )
            rows.append(row)
    rows += rng.sample(rows, 25) + [rows[40]] * 200
    rng.shuffle(rows)
    return rows


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    numbers = [
        "1.5",
        " 2 ",
        "-.5e1",
        "+3.",
        '"7"',
        "1e999",
        "inf",
        "1f",
        "0x1p3",
        "\t4",
        "NA",
        "",
        "ERR",
        '"1,5"',
        "٣",
    ]
    statuses = [
        "NORMAL",
        "BROKEN",
        '"BROKEN"',
        "BROKEN ",
        "null",
        '""',
        '"STOPPED, ""VALVE"""',
    ]
    long_file = [",timestamp,sensor_00,sensor_01,sensor_00,machine_status"] + [
        f"{n},{START + timedelta(minutes=rng.randrange(150))},{rng.choice(numbers[:7])},{rng.choice(numbers)},9,"
        + rng.choice(statuses)
        for n in range(120)
    ]
    malformed_lines = [
        "",
        long_file[0],
        "1,2025-02-30 00:00:00,1,1,1,BROKEN",
        "1,2025-02-01 24:00:00,1,1,1,BROKEN",
        "1,2025-02-01 23:59:60,1,1,1,BROKEN",
        "1,2025-2-1 00:00:00,1,1,1,BROKEN",
        "1,2025-02-01 00:00:00 ,1,1,1,BROKEN",
        '1,"2025-02-01 00:00:00,1,1,1,BROKEN',
        "1,2025-02-01 00:00:00,1",
        long_file[1] + long_file[2],
        '"a",b ' * 6_000,
    ]
    files = {
        10: long_file + malformed_lines,
        11: [
            'machine_status,"sensor_19",UNNAMED: 0,timestamp,spare',
            "BROKEN,5,0,2025-01-01 00:00:50,",
        ]
        + ["BROKEN,,1,2025-01-01 00:02:10,N/A"],
        12: [None, "0,2025-01-01 00:00:00,1,NORMAL", ""],
        13: ["timestamp,sensor_00"],
        14: [
            "Timestamp,sensor_00",
            "2025-01-01 00:00:00,-inf",
            "2025-01-01 00:00:01,3",
        ],
        15: ['"timestamp,sensor_00', "2025-01-01 00:00:00,1"],
        16: ["timestamp", "2025-01-01 00:00:00"],
    }
    rows = [
        (file_id, line_no, file_id % 3, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]
    rows += rng.sample(rows, 10) + [rows[0]] * 2 + [rows[5]] * 60
    rng.shuffle(rows)
    return rows


def _generate_prediction_log(rng: random.Random, readings: list[dict]) -> list[tuple]:
    scores = [0.0, 0.1, 0.3, 0.5, 0.5000001, 0.7, 0.9, 1.0] * 3 + [
        None,
        math.nan,
        -1.0,
        1.5,
    ]
    rows = [
        (
            n,
            rng.choice(readings)["reading_id"],
            rng.choice(["field_a", "field_a", "Field_a", "é"]),
            rng.choice(scores),
        )
        for n in range(1_500)
    ]
    normal_reading = next(
        row for row in readings if row["machine_status"] == "NORMAL" and row["ts"]
    )
    rows += [
        (2_000, 99_999, "orphan", 0.9),
        (2_001, normal_reading["reading_id"], "quiet", 0.2),
    ]
    rows = [(*row, START + timedelta(minutes=rng.randrange(10_000))) for row in rows]
    return rows + rng.sample(rows, 30)


def _models(rng: random.Random) -> dict[str, list]:
    stddevs = dict.fromkeys(SENSORS[:4], 2.0) | {
        "sensor_10": 0.0,
        "sensor_17": 900.0,
        "operational_hr": 800.0,
    }
    features = [
        (
            model_id,
            feature,
            10.0 * index,
            stddev,
            rng.gauss(0, 0.3),
            *(rng.gauss(0, 0.5) for _ in range(3)),
        )
        for model_id in (1, 2, 3)
        for index, (feature, stddev) in enumerate(stddevs.items())
    ]
    nodes = [
        (model_id, tree_no, node_no)
        + (
            (rng.randint(1, 3), rng.gauss(0, 1), None)
            if node_no < 4
            else (None, None, rng.gauss(0, 1))
        )
        for model_id in (1, 2)
        for tree_no in (1, 2, 5)
        for node_no in range(1, 8)
    ]
    incomplete_tree_nodes = [
        (2, 6, 1, None, 0.5, None),
        (2, 6, 3, 2, 0.0, None),
        (2, 6, 6, None, None, 0.4),
        (2, 7, 2, None, None, 9.0),
    ]
    saved_models = [
        (1, START, 2, 3, 0.1, 100),
        (2, START, 2, 5, 0.1, 100),
        (3, START - timedelta(days=1), 2, 0, 0.1, 100),
    ]
    return {
        "saved_models": saved_models,
        "model_features": features,
        "model_nodes": nodes + incomplete_tree_nodes,
    }
