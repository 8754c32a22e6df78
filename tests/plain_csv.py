"""Pure-Python reference implementation of the CSV parsing and ingestion rules for delivered files."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq

from gazelake.schemas import (
    METADATA_COLUMNS,
    DOUBLE,
    EPOCH_KEYS,
    INT,
    LOG_FILE_SCHEMA,
    TEXT,
    TRACKER_MEASURES,
    is_flag,
)
from gazelake.settings import LogLayout
from tests.comparing import run_reference_query
from tests.odd_study import make_arrow_table

BOM = "\N{BYTE ORDER MARK}"


def records(text: str, multiline: bool = True) -> list[list[str]]:
    parsed, fields, field, in_quotes, field_started, pos, record_start = (
        [],
        [],
        "",
        False,
        False,
        0,
        0,
    )
    while pos <= len(text):
        lookahead = text[pos : pos + 2]
        newline_length = (
            0
            if in_quotes or not multiline
            else 2 if lookahead == "\r\n" else int(lookahead[:1] == "\n")
        )
        if newline_length or pos == len(text):
            parsed += [[*fields, field]] if pos > record_start else []
            fields, field, field_started = [], "", False
            pos = record_start = pos + max(newline_length, 1)
            continue
        if in_quotes and lookahead == '""':
            field, pos = field + '"', pos + 1
        elif lookahead[0] == '"' and (in_quotes or not field_started):
            in_quotes, field_started = not in_quotes, True
        elif lookahead[0] == "," and not in_quotes:
            fields = [*fields, field]
            field = ""
            field_started = False
        else:
            field, field_started = field + lookahead[0], True
        pos += 1
    return [[cell.strip(" \t") for cell in record] for record in parsed]


def clean_names(header: list[str]) -> list[str]:
    names, name_counts = [], Counter()
    for position, raw_name in enumerate(header, start=1):
        words = re.findall("[A-Za-z0-9]+", re.sub("([a-z])([A-Z])", r"\1 \2", raw_name))
        name = "_".join(words).lower() or str(position)
        name = "x" + name if name[0].isdigit() else name
        name_counts[name] += 1
        names.append(name if name_counts[name] == 1 else f"{name}_{name_counts[name]}")
    return names


def number(cell: str | None) -> float | None:
    is_decimal = cell and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell, re.ASCII
    )
    return float(cell) if is_decimal and math.isfinite(float(cell)) else None


def whole(cell: str | None, bits: int = 64) -> int | None:
    if number(cell) is None:
        return None
    value = Fraction(cell)
    return (
        int(value)
        if value.denominator == 1 and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def normalize_csv_strings(table: pa.Table) -> pa.Table:
    """Trim spaces and tabs from strings, then replace empty and NA values with null."""

    def normalize_cell(value: object) -> object:
        value = value.strip(" \t") if isinstance(value, str) else value
        return None if value in ("", "NA") else value

    return pa.table(
        {
            name: list(map(normalize_cell, table[name].to_pylist()))
            for name in table.column_names
        },
        table.schema,
    )


class ReferenceDeliveries:
    """Expected results of the ingestion queries for a directory of input tables."""

    def __init__(self, folder: str) -> None:
        self.deliveries = pq.read_table(f"{folder}/deliveries.parquet").to_pylist()
        self.headers = []
        self.profile = []
        self.samples = []
        self.rejected = []
        self.log = []
        self.misfit_records = 0
        self.marker_times: dict[int, list[list[int | None]]] = defaultdict(list)
        self.usable: dict[tuple[int, str], tuple[list[str], dict[int, list[str]]]] = {}
        lines_by_delivery = defaultdict(dict)
        for line in pq.read_table(f"{folder}/delivery_lines.parquet").to_pylist():
            lines_by_delivery[line["delivery_id"]][line["line_no"]] = line["line_text"]
        session_by_delivery = {
            delivery["delivery_id"]: delivery["session_id"]
            for delivery in self.deliveries
        }
        for delivery_id, lines in lines_by_delivery.items():
            self._load_samples(delivery_id, session_by_delivery.get(delivery_id), lines)
        for delivery in self.deliveries:
            self._load_log(
                delivery["delivery_id"],
                delivery["session_id"],
                delivery["log_csv"] or "",
            )

    def latest(self) -> dict[int, int]:
        """Map each session ID to its latest delivery ID."""
        sorted_deliveries = sorted(
            self.deliveries,
            key=lambda delivery: (delivery["delivered_at"], delivery["delivery_id"]),
        )
        return {
            delivery["session_id"]: delivery["delivery_id"]
            for delivery in sorted_deliveries
        }

    def _load_samples(
        self, delivery_id: int, session_id: int | None, lines: dict[int, str]
    ) -> None:
        header = sum(records(lines.pop(1, "").removeprefix(BOM), multiline=False), [])
        names, accepted = clean_names(header), {}
        for line_no, text in sorted(lines.items()):
            cells = sum(records(text, multiline=False), [])
            cells_by_name = dict(zip(names, cells))
            timestamp = whole(cells_by_name.get("timestamp"))
            rejection_checks = {
                "unknown_delivery": session_id is None,
                "no_header": not header,
                "empty": not text.strip(", \t"),
                "field_count": len(cells) != len(header),
                "bad_timestamp": timestamp is None,
                "repeated_timestamp": timestamp in accepted,
            }
            reason = next(
                (check for check, failed in rejection_checks.items() if failed), None
            )
            if reason:
                self.rejected.append(
                    {
                        "delivery_id": delivery_id,
                        "line_no": line_no,
                        "reason": reason,
                        "line_text": text,
                    }
                )
                continue
            accepted[timestamp] = cells
            measures = {
                name: number(cells_by_name.get(name)) for name in TRACKER_MEASURES
            }
            flags = {
                name: int(value != 0)
                for name, value in measures.items()
                if is_flag(name) and value is not None
            }
            self.samples.append(
                {
                    "delivery_id": delivery_id,
                    "timestamp_ms": timestamp,
                    "session_id": session_id,
                    "line_no": line_no,
                }
                | measures
                | flags
            )
        if session_id is not None:
            self._describe(delivery_id, "samples", header, accepted)

    def _load_log(self, delivery_id: int, session_id: int, text: str) -> None:
        header, *data_records = records(text.removeprefix(BOM)) or [[]]
        trials = {}
        for row_no, cells in enumerate(data_records, start=1):
            cells_by_name = {
                name: cell
                for name, cell in zip(clean_names(header), cells)
                if cell not in ("", "NA")
            }
            self.misfit_records += len(cells) != len(header)
            if len(cells) != len(header) or not cells_by_name:
                continue
            parsers = {
                TEXT: lambda cell: cell,
                DOUBLE: number,
                INT: lambda cell: whole(cell, 32),
            }
            row = {
                field.name: parsers.get(field.dataType, whole)(
                    cells_by_name.get(field.name)
                )
                for field in LOG_FILE_SCHEMA
            }
            self.log.append(
                {"delivery_id": delivery_id, "row_no": row_no, "session_id": session_id}
                | row
            )
            markers = [
                whole(cell)
                for name, cell in zip(clean_names(header), cells)
                if name.startswith("et_")
            ]
            self.marker_times[delivery_id].append(markers)
            trials |= {row_no: cells} if row[LogLayout.trial] is not None else {}
        self._describe(delivery_id, "log", header, trials)

    def _describe(
        self,
        delivery_id: int,
        kind: str,
        header: list[str],
        valid_records: dict[int, list[str]],
    ) -> None:
        self.usable[delivery_id, kind] = clean_names(header), valid_records
        for index, (raw_name, name) in enumerate(zip(header, clean_names(header))):
            column_key = {
                "delivery_id": delivery_id,
                "kind": kind,
                "position": index + 1,
            }
            non_null_count = sum(
                cells[index] not in ("", "NA") for cells in valid_records.values()
            )
            self.headers.append(column_key | {"raw_name": raw_name, "clean_name": name})
            self.profile.append(
                column_key
                | {
                    "clean_name": name,
                    "records": len(valid_records),
                    "filled_cells": non_null_count,
                    "is_empty": not non_null_count,
                }
            )


load_reference_deliveries = cache(ReferenceDeliveries)


@cache
def delivered_epochs(folder: str) -> list[dict]:
    """Run the main job's reference SQL query on each session's latest delivery."""
    reference = load_reference_deliveries(folder)
    latest = reference.latest()
    inputs = {
        name: make_arrow_table(
            name,
            [row for row in rows if row["delivery_id"] == latest[row["session_id"]]],
        )
        for name, rows in (
            ("gaze_samples", reference.samples),
            ("trial_log", reference.log),
        )
    }
    return [
        {key: row[key] for key in EPOCH_KEYS}
        | {"delivery_id": latest[row["session_id"]]}
        | row
        for row in run_reference_query("preprocess_study", folder, **inputs).to_pylist()
    ]


@cache
def combined_under_own_headers(folder: str) -> list[dict]:
    """Label each delivery's samples in timestamp order, forward-filling markers and trial attributes."""
    reference = load_reference_deliveries(folder)
    combined = []
    for delivery in reference.deliveries:
        (sample_columns, samples), (log_columns, trials) = (
            reference.usable.get((delivery["delivery_id"], kind), ([], {}))
            for kind in ("samples", "log")
        )
        markers = defaultdict(list)
        for row_no, cells in trials.items():
            for marker_index in (
                i for i, name in enumerate(log_columns) if name.startswith("et_")
            ):
                markers[whole(cells[marker_index])].append((row_no, marker_index))
        attributes, active_markers = {}, []
        for timestamp, cells in sorted(samples.items()):
            active_markers = markers.get(timestamp) or active_markers[-1:]
            for row_no, marker_index in active_markers:
                record = trials[row_no]
                attributes |= {
                    i: record[i]
                    for i in _attribute_indexes(tuple(log_columns))
                    if record[i] not in ("", "NA")
                }
                keys = {
                    "delivery_id": delivery["delivery_id"],
                    "timestamp_ms": timestamp,
                    "row_no": row_no,
                }
                row = keys | {
                    "marker_pos": marker_index + 1,
                    "session_id": delivery["session_id"],
                    "trial": whole(record[log_columns.index(LogLayout.trial)]),
                    "block": log_columns[marker_index]
                    .removeprefix("et_")
                    .replace("time", "", 1),
                    "attributes": [
                        {"name": log_columns[i], "value": value}
                        for i, value in sorted(attributes.items())
                    ],
                    "measures": _parse_custom_measures(sample_columns, cells),
                }
                combined += [] if "off" in row["block"] else [row]
    return combined


def log_order(folder: str) -> list[dict]:
    reference = load_reference_deliveries(folder)
    results = []
    for delivery in (
        delivery for delivery in reference.deliveries if delivery["log_csv"] is not None
    ):
        delivery_id = delivery["delivery_id"]
        marker_times = [
            time
            for times in reference.marker_times[delivery_id]
            if set(times) - {None}
            for time in times
        ]
        non_null_times = [time for time in marker_times if time is not None]
        results.append(
            {
                "delivery_id": delivery_id,
                "session_id": delivery["session_id"],
                "marker_columns": [
                    name
                    for name in reference.usable[delivery_id, "log"][0]
                    if name.startswith("et_")
                ],
                "markers": len(non_null_times),
                "null_markers": marker_times.count(None),
                "decreases": sum(
                    current < previous for previous, current in pairwise(non_null_times)
                ),
                "in_order": non_null_times == sorted(non_null_times),
            }
        )
    return results


def tracking_overview(folder: str) -> list[dict]:
    """Return tracking statistics for every expected block of each delivery, along with delivery-level metrics."""
    overview = []
    for delivery_id, rows in _combined_by_delivery(folder).items():
        gazes_by_block = defaultdict(list)
        for row in (row for row in rows if row["block"] != "response"):
            measures = {
                measure["name"]: measure["value"] for measure in row["measures"]
            }
            gazes_by_block[row["trial"], row["block"]].append(
                (measures.get("comb_gaze_x"), measures.get("comb_gaze_y"))
            )
        blocks = [
            {"delivery_id": delivery_id, "trial": trial, "block": block}
            | _compute_tracking_stats(gazes_by_block.get((trial, block)))
            for trial in range(max(row["trial"] for row in rows) + 1)
            for block in {block for _, block in gazes_by_block}
        ]
        all_gazes = sum(gazes_by_block.values(), [])
        tracked_gazes = [gaze for gaze in all_gazes if None not in gaze]
        cell_counts = Counter(
            _nearest_center(x, y)
            for x, y in tracked_gazes
            if 0 <= x <= 1920 and 0 <= y <= 1080
        )
        delivery_metrics = {
            "overall_perc": _compute_tracking_stats(all_gazes)["perc"],
            "designed_blocks": len(blocks),
            "missing_blocks": sum(block["perc"] == 0 for block in blocks),
            "mapped_samples": sum(
                count
                for count in cell_counts.values()
                if count / cell_counts.total() >= 0.001
            ),
        }
        overview += [block | delivery_metrics for block in blocks]
    return overview


def saved_columns(folder: str) -> list[dict]:
    """Return the attribute and measure columns expected in each delivery's combined file, with summary statistics."""
    reference = load_reference_deliveries(folder)
    rows_by_delivery = _combined_by_delivery(folder)
    results = []
    for column in (
        column
        for column in reference.profile
        if column["delivery_id"] in rows_by_delivery and not column["is_empty"]
    ):
        rows, name, is_measure = (
            rows_by_delivery[column["delivery_id"]],
            column["clean_name"],
            column["kind"] == "samples",
        )
        log_columns = tuple(reference.usable[column["delivery_id"], "log"][0])
        if (
            _parse_custom_measures([name], ["1"])
            if is_measure
            else column["position"] - 1 in _attribute_indexes(log_columns)
        ):
            name, array_column = (
                (name.replace("average", "comb", 1), "measures")
                if is_measure
                else (name, "attributes")
            )
            values = [
                entry["value"]
                for row in rows
                for entry in row[array_column]
                if entry["name"] == name
            ]
            stats = {"name": name, "row_count": len(rows), "filled_rows": len(values)}
            stats["value_sum"] = sum(values) if is_measure and values else None
            results.append(
                {key: column[key] for key in ("delivery_id", "kind", "position")}
                | stats
            )
    return results


def _combined_by_delivery(folder: str) -> dict[int, list[dict]]:
    rows_by_delivery = defaultdict(list)
    for row in combined_under_own_headers(folder):
        rows_by_delivery[row["delivery_id"]].append(row)
    return rows_by_delivery


def _compute_tracking_stats(gazes: list[tuple] | None) -> dict:
    if not gazes:
        return dict.fromkeys(["n", "tracked", "perc"])
    tracked_count = sum(None not in gaze for gaze in gazes)
    return {
        "n": len(gazes),
        "tracked": tracked_count,
        "perc": round(Fraction(10000 * tracked_count, len(gazes))) / 100,
    }


def _nearest_center(x: float, y: float) -> tuple[float, float]:
    grid_x = 30 * x / 1920
    grid_y = 30 * y / (1080 * math.sqrt(3))
    centers = [
        (math.floor(grid_x + 0.5), math.floor(grid_y + 0.5)),
        (math.floor(grid_x) + 0.5, math.floor(grid_y) + 0.5),
    ]
    return min(
        centers,
        key=lambda center: (grid_x - center[0]) ** 2 + 3 * (grid_y - center[1]) ** 2,
    )


@cache
def _attribute_indexes(names: tuple[str, ...]) -> list[int]:
    bounds = sorted(
        names.index(name) for name in ("stimuli", LogLayout.trial) if name in names
    )
    return [
        index
        for index, name in enumerate(names)
        if (bounds[0] <= index <= bounds[-1] or re.search("et_|key|_rt|correct", name))
        and not (name.startswith("et_") or name == LogLayout.trial)
    ]


def _parse_custom_measures(names: list[str], cells: list[str]) -> list[dict]:
    measures = []
    for name, value in zip(names, map(number, cells)):
        if (
            value is None
            or name in ("timestamp", "recording_session_label", *METADATA_COLUMNS)
            or name.startswith("ip")
        ):
            continue
        is_flag_column = "in_blink" in name or "in_saccade" in name
        measures.append(
            {
                "name": name.replace("average", "comb", 1),
                "value": float(value != 0) if is_flag_column else value,
            }
        )
    return measures
