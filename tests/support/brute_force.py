"""The expected rows of jobs that have no SQL definition, worked out the slow and obvious way."""

import csv
import io
import json
import math
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import PurePosixPath

import numpy as np
import pyarrow.parquet as pq
from deskclock.plans.layers import LAYERS
from deskclock.schema import RAW_CONVERSATIONS, RAW_EVENTS, STAGED_EVENTS, column_names
from tests.support.desks import INPUT_SCHEMAS, write_dataset
from tests.support.results import connect

CONVERSATION_KEY = ["instance", "account_id", "conversation_id"]


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def group_rows(rows: list[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def _mean(rows: list[dict], column: str) -> float | None:
    values = [row[column] for row in rows if row[column] is not None]
    return sum(values) / len(values) if values else None


# Landed files


class Nested(str):
    """The JSON text of an object or array."""


def _split_csv(text: str, delimiter: str) -> list[str] | None:
    try:
        return next(csv.reader([text], delimiter=delimiter, strict=True)) or [""]
    except csv.Error:
        return None


def _parse_json_fields(body: str) -> dict | None:
    try:
        typed = json.loads(body)
        spelled = json.loads(body, parse_int=str, parse_float=str)
    except ValueError:
        return None
    if not isinstance(typed, dict):
        return None
    for name, value in typed.items():
        if isinstance(value, dict | list):
            spelled[name] = Nested(
                json.dumps(value, separators=(",", ":"), ensure_ascii=False)
            )
        elif isinstance(value, bool):
            spelled[name] = json.dumps(value)
    return spelled


def _read_landed_files(folder: str) -> list[dict]:
    """The supported files in path order, with their column ``names`` and parsed ``records``."""
    records = group_rows(table(folder, "landing_records"), "file_id")
    files = []
    for file in sorted(
        table(folder, "landing_files"), key=lambda file: file["file_path"]
    ):
        suffix = PurePosixPath(file["file_path"]).suffix.lower()
        if suffix not in (".csv", ".json", ".jsonl", ".ndjson"):
            continue
        header, names = file["header_line"], []
        if suffix == ".csv" and header is not None:
            delimiter = max(",;\t|", key=header.count)
            names = _split_csv(header, delimiter)
        own = records[file["file_id"],]
        for record in own:
            body, record["fields"] = record["body"], None
            if body is not None and suffix != ".csv":
                record["fields"] = _parse_json_fields(body)
            elif body is not None and names:
                values = _split_csv(body, delimiter) or []
                if len(values) == len(names):
                    record["fields"] = {
                        name: value or None for name, value in zip(names, values)
                    }
        good = [record["fields"] for record in own if record["fields"] is not None]
        names = sorted({*names, *(name for fields in good for name in fields)})
        found = {
            "is_csv": suffix == ".csv",
            "names": names,
            "records": own,
            "good": good,
        }
        files.append(file | found)
    return files


def _time(text: str | None) -> datetime | None:
    clock = r"[ T](\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?(?:Z|[+-]\d\d(?::?\d\d)?)?"
    match = re.fullmatch(
        rf"(\d{{4}})[-/](\d\d)[-/](\d\d)(?:{clock})?", (text or "").strip(" ")
    )
    if not match:
        return None
    *parts, fraction = match.groups("0")
    try:
        return datetime(*map(int, parts), int(fraction.ljust(6, "0")[:6]))
    except ValueError:
        return None


def _parse_decimal(text: str | None) -> Decimal | None:
    is_number = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "")
    return Decimal(text) if is_number else None


def _parse_integer(text: str | None) -> int | None:
    if (number := _parse_decimal(text)) is None:
        return None
    whole = int(number.to_integral_value(ROUND_HALF_UP))
    return whole if -(2**63) <= whole < 2**63 else None


def ingest_raw_folder(folder: str) -> list[dict]:
    rows = []
    for file in _read_landed_files(folder):
        stem = PurePosixPath(file["file_path"]).stem.lower()
        base = "_".join(re.split(r"\W+", stem, flags=re.ASCII)).strip("_") or "dataset"
        base = "t_" * base[0].isdigit() + base
        free = {base if n == 1 else f"{base}_{n}": n for n in range(1, len(rows) + 2)}
        for row in rows:
            free.pop(row["table_name"], None)
        rows.append(
            {
                "file_path": file["file_path"],
                "table_name": min(free, key=free.get),
                "row_count": len(file["good"]),
                "malformed_count": len(file["records"]) - len(file["good"]),
                "column_names": file["names"],
            }
        )
    return rows


def _read_text_rows(folder: str, source: str, is_csv: bool, layout: str) -> list[dict]:
    return [
        {"file_path": file["file_path"]}
        | {name: fields.get(name) for name in column_names(layout)}
        for file in _read_landed_files(folder)
        if (file["source_table"], file["is_csv"]) == (source, is_csv)
        for fields in file["good"]
    ]


def read_csv_conversations(folder: str) -> list[dict]:
    return _read_text_rows(folder, "conversations", True, RAW_CONVERSATIONS)


def read_json_events(folder: str) -> list[dict]:
    rows = _read_text_rows(folder, "conversation_events", False, RAW_EVENTS)
    return [{name: value and str(value) for name, value in row.items()} for row in rows]


def infer_landing_schemas(folder: str) -> list[dict]:
    fits = {
        "boolean": lambda text: text.strip(" ").lower() in ("true", "false"),
        "bigint": lambda text: re.fullmatch(r" *[+-]?\d+ *", text)
        and _parse_integer(text) is not None,
        "double": lambda text: _parse_decimal(text) is not None,
        "timestamp": _time,
        "nested": lambda text: isinstance(text, Nested),
    }
    rows = []
    for file in _read_landed_files(folder):
        for name in file["names"]:
            values = [fields[name] for fields in file["good"] if fields.get(name)]
            fitting = [
                kind for kind, fit in fits.items() if values and all(map(fit, values))
            ]
            rows.append(
                {
                    "file_path": file["file_path"],
                    "column_name": name,
                    "inferred_type": [*fitting, "string"][0],
                    "value_count": len(values),
                }
            )
    return rows


def validate_landed_events(folder: str) -> list[dict]:
    strict = ["id", "account_id", "inbox_id", "conversation_id", "instance"]
    rows = []
    for file in _read_landed_files(folder):
        for record in (
            file["records"] if file["source_table"] == "conversation_events" else []
        ):
            text = (record["fields"] or {}).get
            bad = [
                name
                for name in strict
                if text(name) and _parse_integer(text(name)) is None
            ]
            verdict = "bad_integer" if bad else "accepted"
            verdict = "malformed" if record["fields"] is None else verdict
            typed = dict.fromkeys(column_names(STAGED_EVENTS))
            if verdict == "accepted":
                typed |= {
                    name: _parse_integer(text(name))
                    for name in [*strict[1:], "user_id"]
                }
                typed |= {
                    f"{name}_utc": _time(text(name))
                    for name in ["created_at", "updated_at"]
                }
                typed["event_id"] = _parse_integer(text("id"))
                if text("event_type"):
                    typed["event_type"] = text("event_type").strip("   　").lower()
            origin = {"record_id": record["record_id"], "file_path": file["file_path"]}
            rows.append(
                origin | {"verdict": verdict, "bad_column": [*bad, None][0]} | typed
            )
    return rows


def ingest_typed_json(folder: str) -> list[dict]:
    kinds = {
        dict: "object",
        list: "array",
        str: "string",
        float: "number",
        bool: "boolean",
    }

    def members(value, path: str):
        steps = (
            [(f".{key}", value[key]) for key in value] if type(value) is dict else []
        )
        steps += [("[]", member) for member in value] if type(value) is list else []
        for step, member in steps:
            if member is not None:
                yield {
                    "path": path + step,
                    "value_type": kinds[type(member)],
                    "value": member,
                }
                yield from members(member, path + step)

    key = ["file_path", "path", "value_type"]
    values = [
        member | {"file_path": file["file_path"], "record_id": record["record_id"]}
        for file in _read_landed_files(folder)
        for record in file["records"]
        if not file["is_csv"] and record["fields"] is not None
        for member in members(json.loads(record["body"], parse_int=float), "$")
    ]
    rows = []
    for group, own in group_rows(values, *key).items():
        row = dict(zip(key, group)) | {"value_count": len(own)}
        row["record_count"] = len(group_rows(own, "record_id"))
        for kind, name in [("number", "number"), ("string", "text")]:
            found = [each["value"] for each in own if each["value_type"] == kind]
            row |= {
                f"{end.__name__}_{name}": end(found, default=None) for end in (min, max)
            }
        rows.append(row)
    return rows


def profile_raw_tables(folder: str) -> list[dict]:
    rows = []
    for name in ["accounts", "agents", "support_conversations", "conversation_events"]:
        content = table(folder, name)
        for position, (column, kind) in enumerate(
            map(str.split, INPUT_SCHEMAS[name].split(",")), 1
        ):
            values = [row[column] for row in content]
            rows.append(
                {
                    "table_name": name,
                    "column_name": column,
                    "column_position": position,
                    "data_type": kind,
                    "row_count": len(values),
                    "null_count": values.count(None),
                    "distinct_count": len(set(values) - {None}),
                }
            )
    return rows


# Stored layers


# Deliveries


# Analyses


def erlang_c_seats(load: float, max_waiting_share: float) -> int:
    """The closed formula in Poisson terms, tried for one seat after another."""

    def poisson(count: int) -> float:
        if not load:
            return float(count == 0)
        return math.exp(count * math.log(load) - load - math.lgamma(count + 1))

    seats, with_a_free_seat = 0, 0.0
    while True:
        with_a_free_seat += poisson(seats)
        seats += 1
        if seats > load:
            all_taken = poisson(seats) * seats / (seats - load)
            if all_taken / (with_a_free_seat + all_taken) <= max_waiting_share:
                return seats
