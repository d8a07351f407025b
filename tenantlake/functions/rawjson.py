"""Values of JSON objects as they were written, character by character."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import functions as F

_BLANK = re.compile(r"[ \t\n\r]*")


def values_as_written(line: str) -> dict[str, str]:
    """Top-level keys of an object line with the text of their values; of repeated keys the last counts."""
    read = json.JSONDecoder().raw_decode
    blank = lambda at: _BLANK.match(line, at).end()
    out, at = {}, blank(blank(0) + 1)
    while line[at] != "}":
        key, at = read(line, at)
        start = blank(blank(at) + 1)  # past the colon
        _, at = read(line, start)
        out[key] = line[start:at]
        at = blank(at)
        if line[at] == ",":
            at = blank(at + 1)
    return out


def _texts(lines: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in lines:
        yield part.map(lambda line: values_as_written(line) if line is not None else None)


def written_values():
    """A column function for the above; lines given as null cost nothing."""
    return F.pandas_udf(_texts, "map<string,string>")
