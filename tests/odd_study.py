"""Generate a small study with data quality issues. All values, including the malformed CSV text, are synthetic.

Timestamps, row numbers and trial numbers are chosen to cross the library's chunk and bucket boundaries.
"""

import csv
import io
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import TimestampNTZType

from gazelake.schemas import (
    DELIVERIES_SCHEMA,
    DOUBLE,
    GAZE_SAMPLES_SCHEMA,
    INT,
    LOG_FILE_SCHEMA,
    LONG,
    TEXT,
    TRACKER_MEASURES,
    TRIAL_LOG_SCHEMA,
    schema,
)
from gazelake.settings import LogLayout

SCHEMAS = {
    "gaze_samples": GAZE_SAMPLES_SCHEMA,
    "trial_log": TRIAL_LOG_SCHEMA,
    "legacy_samples": schema(
        session_id=LONG,
        timestamp_ms=LONG,
        trials_this_n=INT,
        block=TEXT,
        stimuli=TEXT,
        correct_ans=TEXT,
        group_label=TEXT,
        key_resp_rt=DOUBLE,
        key_resp_corr=INT,
        **dict.fromkeys(TRACKER_MEASURES, TEXT),
    ),
    "deliveries": DELIVERIES_SCHEMA,
    "delivery_lines": schema(delivery_id=LONG, line_no=LONG, line_text=TEXT),
    "recordings": schema(
        session_id=LONG,
        participant_id=LONG,
        site=TEXT,
        sample_rate_hz=INT,
        recorded_at=TimestampNTZType(),
    ),
    "participants": schema(participant_id=LONG, cohort=TEXT, age_years=INT),
    "pictures": schema(stimuli=TEXT, category=TEXT, luminance=DOUBLE),
    "interest_areas": schema(
        area_id=LONG,
        stimuli=TEXT,
        area_name=TEXT,
        x_min=DOUBLE,
        x_max=DOUBLE,
        y_min=DOUBLE,
        y_max=DOUBLE,
    ),
}

PICTURES = ["face.png", "scène, été.png", 'say "hi".png']
EDGE_CASE_NAMES = [
    None,
    None,
    "",
    "NA",
    " face.png ",
    "FACE.png",
    "two\nlines\r\nand\rmore",
    "back\\slash",
    "#hash",
]
MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
INVALID_NUMBERS = [
    ".",
    "",
    "NA",
    "NaN",
    "Infinity",
    "1e999",
    "0x1F",
    "1d",
    "1_0",
    "١٢",
    "--",
    "1.2.3",
    "e5",
    "+",
    "1 2",
]
EDGE_CASE_NUMBERS = [" 512.5\t", "+6e2", "550.", ".5E3", "0", "-0"]
EDGE_CASE_TIMESTAMPS = [
    "12.0",
    "1.3e1",
    "140e-1",
    " 15 ",
    "16.5",
    "17.00000000000000000001",
    "0e99",
    "-3",
    "1e19",
    "1e-400",
    "",
    "x",
]
LARGE_TIMESTAMPS = [
    "9007199254740993",
    "9007199254740992",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
]

Rows = list[dict]


def write_edge_case_study(output_dir: Path, seed: int = 0, empty: bool = False) -> str:
    for name, rows in generate_edge_case_tables(seed).items():
        pq.write_table(
            make_arrow_table(name, [] if empty else rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named study table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def generate_edge_case_tables(seed: int = 0) -> dict[str, Rows]:
    rng = Random(seed)
    samples, log = [], []
    for session_id in range(-2, 10):
        origin = rng.choice([-3000, 2**16 - 2500, 2**20 - 4000, 2**33 - 1500])
        session_samples, session_log = _generate_recording(
            rng, session_id, origin, period=[1, 2, 4][session_id % 3], trials=6
        )
        samples += session_samples if session_id != 8 else []
        log += session_log if session_id != 9 else []
    response_only_row = {
        "session_id": 20,
        "row_no": 1,
        "remember_loop_this_trial_n": 3,
        "et_responsetime": 7,
    }
    negative_trial_row = {
        "session_id": 21,
        "row_no": 1,
        "remember_loop_this_trial_n": -3,
        "et_fixationtime": 7,
    }
    log += [
        response_only_row,
        negative_trial_row,
        {"session_id": 22, "row_no": 1},
        response_only_row | {"session_id": 23, "et_responsetime": 8},
    ]
    samples += [
        {"session_id": session_id, "timestamp_ms": 7} for session_id in range(20, 24)
    ]

    deliveries, lines = _generate_deliveries(rng)
    tables_with_duplicates = {
        "gaze_samples": samples,
        "trial_log": log,
        "legacy_samples": _generate_legacy_samples(rng),
        "delivery_lines": lines,
    }
    for rows in tables_with_duplicates.values():
        rows += rng.choices(rows, k=25) * 2
        rng.shuffle(rows)
    return (
        tables_with_duplicates
        | {"deliveries": deliveries}
        | _generate_lookup_tables(rng)
    )


def _generate_gaze(rng: Random, times: range) -> Rows:
    """Generate samples with periods of rest, saccades, blinks, off-screen gaze and single-eye tracking loss."""
    rows = []
    pupil_size = rng.uniform(400, 700)
    state_end = times.start
    for time in times:
        if time >= state_end:
            state = rng.choices(
                ["rest", "saccade", "blink", "away", "one eye", "gap"],
                [14, 3, 2, 1, 1, 1],
            )[0]
            state_end = time + rng.choice([8, 11, 50, 61, 130, 330])
            x = rng.choice(
                [540.0, 1380.0, *[round(rng.uniform(500, 1400), 1) for _ in range(8)]]
            )
            y = (
                1100.0
                if state == "away"
                else rng.choice(
                    [0.0, 540.0, *[round(rng.uniform(0, 600), 1) for _ in range(8)]]
                )
            )
        if state == "gap":
            continue
        pupil_size += rng.uniform(-1, 1)
        x += 5 * times.step if state == "saccade" else rng.choice([0, 0, 0, 0.5, -0.5])
        row = {
            "timestamp_ms": time,
            "average_acceleration_x": rng.choice([0.0, 12.5, math.nan]),
        }
        for eye, offset in (("average", 0), ("left", -2), ("right", 3)):
            is_untracked = state == "blink" or (state == "one eye" and eye != "right")
            pupil = rng.choices(
                [
                    round(pupil_size + offset * rng.random()),
                    0,
                    -5,
                    None,
                    3 * round(pupil_size),
                ],
                [600, 2, 1, 1, 2],
            )[0]
            values = {
                "gaze_x": x + offset,
                "gaze_y": y + offset if rng.random() > 0.002 else None,
                "pupil_size": pupil,
            }
            row |= {
                f"{eye}_{name}": rng.choice(MISSING_VALUES) if is_untracked else value
                for name, value in values.items()
            }
            row |= {
                f"{eye}_in_{kind}": 2 * (state == kind) if rng.random() > 0.01 else None
                for kind in ("blink", "saccade")
            }
        rows.append(row)
    return rows


def _generate_marker(
    rng: Random, time: int, trial_start: int, previous_markers: list
) -> int | None:
    """Return a marker timestamp that is occasionally null, between samples, tied with the last one or out of order."""
    anomalies = [None, time + 1, *previous_markers[-1:], trial_start - 60]
    return rng.choices([time, *anomalies], [20] + [1] * len(anomalies))[0]


def _generate_recording(
    rng: Random, session_id: int, origin: int, period: int, trials: int
) -> tuple[Rows, Rows]:
    """Generate a session's samples and log, with duplicate and skipped trial numbers and occasional timestamp gaps."""
    samples, log, time = (
        _generate_gaze(rng, range(origin - 40, origin, period)),
        [],
        origin,
    )
    first_row, trial = (
        (4093, 4092) if session_id == 0 else (1, -2 if session_id == 1 else -1)
    )
    for row_no in range(first_row, first_row + trials):
        markers, start = [], time
        fixation_ms = rng.choice([60, 300, 900])
        stimulus_ms = rng.choice([100, 400, 404, 500, 504, 780, 1000])
        for duration in (fixation_ms, 20, stimulus_ms, 20, 60):
            markers.append(_generate_marker(rng, time, start, markers))
            time += duration
        trial_samples = _generate_gaze(rng, range(start, time, period))
        anomaly = rng.choice(
            [{}] * 8
            + [
                {"average_pupil_size": 0.0},
                {"average_gaze_x": None},
                {"left_pupil_size": None},
            ]
        )
        anomaly_end = rng.choice([time, (start + time) // 2])
        samples += [
            row | anomaly if row["timestamp_ms"] < anomaly_end else row
            for row in trial_samples
        ]
        trial += rng.choice([1, 1, 1, 1, 0, 2])
        log.append(
            {
                "session_id": session_id,
                "row_no": row_no,
                "stimuli": rng.choice(PICTURES * 7 + EDGE_CASE_NAMES),
                "trial_type": rng.choice(["old", "new"] * 6 + [None, "Old"]),
                "correct_ans": rng.choice(["left", "right", None]),
                "remember_loop_this_trial_n": trial if rng.random() > 0.05 else None,
                **dict(zip(LogLayout.markers, markers)),
                "key_resp_corr": rng.choice([1, 1, 1, 0, None]),
                "key_resp_rt": rng.choice(
                    [round(rng.random(), 3)] * 8 + MISSING_VALUES
                ),
            }
        )
        time += rng.choice([0] * 8 + [3 * 2**20])
    log.append(
        log[-1]
        | {"row_no": first_row + 9000, "stimuli": None, "et_responsetime": time - 20}
    )
    return [
        row | {"session_id": session_id, "recording_session_label": f"S {session_id}"}
        for row in samples
    ], log


def _format_cell(rng: Random, value: float | None) -> str:
    if rng.random() < 0.01:
        return rng.choice(INVALID_NUMBERS + EDGE_CASE_NUMBERS)
    return "." if value is None else str(value)


def _generate_legacy_samples(rng: Random) -> Rows:
    rows = []
    for session_id in range(4):
        time = -1500
        trial_blocks = [(None, None)] + [
            (trial, block)
            for trial in range(session_id * 2)
            for block in ("fixationtime", "stimulustime", "texttime")
        ]
        for trial, block in trial_blocks:
            labels = {
                "trials_this_n": rng.choice([trial] * 15 + [None]),
                "block": rng.choice([block] * 15 + [None, "Texttime"]),
            }
            attributes = {
                "stimuli": rng.choice(PICTURES + EDGE_CASE_NAMES),
                "correct_ans": "left",
                "key_resp_rt": rng.choice([0.5, math.nan]),
            }
            times = range(time, time + rng.choice([80, 320, 610]), 1 + session_id % 2)
            for row in _generate_gaze(rng, times):
                if rng.random() < 0.003:
                    attributes |= rng.choice(
                        [
                            {"stimuli": None},
                            {"group_label": "b"},
                            {"key_resp_rt": 0.25},
                            {"key_resp_corr": 1},
                        ]
                    )
                measures = {
                    name: _format_cell(rng, row[name]) for name in TRACKER_MEASURES
                }
                rows.append(
                    {
                        "session_id": session_id,
                        **row,
                        **labels,
                        **attributes,
                        **measures,
                    }
                )
            time = times.stop
    # Edge cases: too few points, just enough, constant distance, constant pupil size, a perfect fit, and an outlier.
    point_sets = [
        [(1, 5), (2, 7)],
        [(1, 5), (2, 7), (3, 6)],
        [(4, 5), (4, 7), (4, 6), (4, 9)],
        [(1, 5), (2, 5), (3, 5), (7, 5)],
    ]
    point_sets += [
        [(x / 10, 500 + 3 * x / 10) for x in range(9)],
        [(x % 3 / 10, 500 + x) for x in range(40)] + [(9000, 1)],
    ]
    for session_id, points in enumerate(point_sets, start=10):
        for time, (distance, size) in enumerate(points):
            measures = {
                "average_gaze_x": str(960 + distance),
                "average_gaze_y": "540",
                "average_pupil_size": str(size),
            }
            rows.append(
                {
                    "session_id": session_id,
                    "timestamp_ms": time,
                    "block": "texttime",
                    **measures,
                }
            )
    return rows


def _record(cells: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_header(rng: Random, names: list[str]) -> str:
    def to_camel_case(name: str) -> str:
        return name[:1] + name.title().replace("_", "")[1:]

    format_name = rng.choice(
        [
            str.upper,
            to_camel_case,
            lambda name: f" {name.replace('_', '. ').title()},\t",
        ]
    )
    return rng.choice(["", "\N{BYTE ORDER MARK}"]) + _record(
        [format_name(name) for name in names]
    )


def _generate_sample_file(rng: Random, samples: Rows) -> list[str]:
    names = rng.sample(
        ["timestamp", "message", "", "2nd", "K", *TRACKER_MEASURES[1:]], 20
    ) + ["left_pupil_size"]
    timestamps = (
        [row["timestamp_ms"] for row in samples]
        + EDGE_CASE_TIMESTAMPS
        + LARGE_TIMESTAMPS
        + [samples[5]["timestamp_ms"]]
    )
    lines = [_generate_header(rng, names)]
    for timestamp, row in zip(timestamps, samples * 2):
        cells = {name: _format_cell(rng, row[name]) for name in TRACKER_MEASURES}
        cells |= {
            "timestamp": timestamp,
            "message": rng.choice(
                [
                    ".",
                    ".",
                    'a, "b"',
                    "x" * 5000 + '"' * 5000 if timestamp == "12.0" else ".",
                ]
            ),
        }
        lines.append(
            _record(
                [cells.get(name, rng.choice(["", " NA"])) for name in names[:-1]] + [1]
            )
        )
    valid_line = lines[9]
    return lines + [
        "",
        " ,\t,",
        "," * 20,
        lines[0],
        valid_line[:30],
        valid_line + valid_line,
        '"' + valid_line,
        valid_line + ',"open, quote',
        'a"b,"c"d',
    ]


def _generate_log_file(rng: Random, log: Rows) -> str:
    names = rng.sample([*LOG_FILE_SCHEMA.names, "", "notes"], 15)
    records = [_generate_header(rng, names), "", "," * 14, "NA, " * 14, "cut, off", " "]
    for row in log:
        cells = {
            name: (
                f"{value}.0" if isinstance(value, int) and rng.random() < 0.5 else value
            )
            for name, value in row.items()
        }
        cells |= {
            "notes": rng.choice([" NA", 'one\r\n"two", three', "[]"]),
            "frame_rate": rng.choice(["None", "6e1"]),
        }
        cells["key_resp_corr"] = rng.choice(
            [cells["key_resp_corr"]] * 3 + ["1.5", "3000000000"]
        )
        records.append(_record([cells.get(name) for name in names]))
    line_end = rng.choice(["\n", "\r\n"])
    return line_end.join(records) + rng.choice(
        ["", line_end, line_end + 'x,"never closed\n,,']
    )


def _generate_deliveries(rng: Random) -> tuple[Rows, Rows]:
    files = []
    for session_id, day in (
        (0, 1),
        (0, 2),
        (0, 2),
        (0, 0),
        (30, 5),
        (31, 5),
        (1, 1),
        (2, 1),
    ):
        samples, log = _generate_recording(
            rng, 30, origin=2**16 - 1200, period=4, trials=3
        )
        files.append(
            (
                session_id,
                day,
                _generate_log_file(rng, log),
                _generate_sample_file(rng, samples),
            )
        )
    _, _, log, lines = files[0]
    files += [
        (1, 9, None, lines[:50]),
        (2, 9, log, [""] + lines[1:9]),
        (32, 0, "", ["a,b", "1,2"]),
        (33, 0, "\n\nstimuli\nx", []),
    ]
    deliveries = [
        {
            "delivery_id": index,
            "session_id": session_id,
            "delivered_at": datetime(2030, 1, 1 + day),
            "folder": "inbox",
            "log_csv": log,
        }
        for index, (session_id, day, log, _) in enumerate(files)
    ]
    numbered_lines = [
        (index, line_no, text)
        for index, (*_, lines) in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]
    numbered_lines += [
        (len(files) - 1, 2, "no header"),
        (99, 1, "timestamp"),
        (99, 2, "1"),
    ]
    return deliveries, [
        dict(zip(SCHEMAS["delivery_lines"].names, line)) for line in numbered_lines
    ]


def _generate_lookup_tables(rng: Random) -> dict[str, Rows]:
    recordings = [
        (
            session_id,
            None if session_id == 7 else session_id % 4,
            rng.choice(["a", "a", "A", None]),
            rng.choice([1000, 500, None]),
            recorded_at,
        )
        for session_id in range(-1, 12)
        for recorded_at in [
            (
                None
                if session_id == 6
                else datetime(2030, 1, 1) + timedelta(rng.randrange(2))
            )
        ]
    ]
    rectangles = [
        (500.0, 1000.0, 0.0, 300.0),
        (900.0, 1380.0, 0.0, 540.0),
        (540.0, 950.0, 250.0, 700.0),
        (0.0, 1.0, 0.0, 1.0),
    ]
    tables = {
        "recordings": recordings,
        "participants": [
            (0, "control", 31),
            (1, "control", None),
            (2, None, 58),
            (9, "patient", 44),
        ],
        "pictures": [
            *zip(
                [*PICTURES, "FACE.png", "unseen.png"],
                ["face", None, "text", "face", "face"],
                [0.2, 0.5, 0.9, math.nan, 0.1],
            )
        ],
        "interest_areas": [
            (10 * picture_index - box_index, name, "area", *box)
            for picture_index, name in enumerate(PICTURES[:2])
            for box_index, box in enumerate(rectangles)
        ],
    }
    return {
        name: [dict(zip(SCHEMAS[name].names, row)) for row in rows]
        for name, rows in tables.items()
    }
