"""Plain-Python versions of the landing-zone rules, used as test oracles.

They read the Parquet tables with DuckDB and apply the rules line by line
with json.loads, so they share no code with the Spark jobs.
"""

from __future__ import annotations

import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb

_BREAK = re.compile(rb"\r\n|\r|\n")
_ENDS_WITH_BREAK = re.compile(rb"(?:\r\n|\r|\n)\Z")
NUMERIC_TEXT = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")


def listing(folder: str) -> list[tuple]:
    path = os.path.join(folder, "landing_files.parquet")
    return duckdb.execute(
        f"SELECT path, modification_time, length, content FROM read_parquet('{path}')"
    ).fetchall()


def split_lines(content: bytes) -> list[bytes]:
    if not content:
        return []
    parts = _BREAK.split(content)
    if _ENDS_WITH_BREAK.search(content):
        parts = parts[:-1]
    return parts


def tags(path: str) -> tuple[str | None, str | None]:
    segments = path.split("/")[1:]
    found = {"OrgId": None, "SyncTs": None}
    for seg in segments:
        for key in found:
            if seg.startswith(key + "="):
                found[key] = seg.split("=", 1)[1]
    return found["OrgId"], found["SyncTs"]


def parse(raw: bytes):
    """(class, value) of a line, with exact decimals."""
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding", None
    try:
        value = json.loads(text, parse_float=Decimal)
    except ValueError:
        return "malformed", None
    return ("object" if isinstance(value, dict) else "non_object"), value


def eligible(path: str, length: int, folder: str | None) -> bool:
    name = path.split("/")[-1]
    return name.endswith(".jsonl") and length > 2 and (folder is None or path.split("/")[0] == folder)


def lines(folder: str, source: str | None = "invoices_v2"):
    """(path, folder, rel, org_id, sync_ts, mtime, line_no, raw, class, value) for eligible files."""
    out = []
    for path, mtime, length, content in listing(folder):
        if not eligible(path, length, source):
            continue
        org, sync = tags(path)
        rel = path.split("/", 1)[1] if "/" in path else ""
        for i, raw in enumerate(split_lines(content), start=1):
            cls, value = parse(raw)
            out.append((path, path.split("/")[0], rel, org, sync, mtime, i, raw, cls, value))
    return out


def amount(value) -> Decimal | None:
    """A finite JSON number or numeric text, exactly."""
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        return Decimal(value)
    if isinstance(value, Decimal):
        return value if value.is_finite() and abs(value) < Decimal("1e300") else None
    if isinstance(value, float):
        return None
    if isinstance(value, str) and NUMERIC_TEXT.match(value.strip()):
        try:
            return Decimal(value.strip())
        except InvalidOperation:
            return None
    return None


def cents(d: Decimal) -> int:
    return int((d * 100).quantize(Decimal(1), rounding=ROUND_HALF_UP))
