"""Landing paths: source folder, relative path, file name and Key=value tags.

A landing path looks like ``<folder>/OrgId=<tenant>/SyncTs=<time>/<file>.jsonl``.
Tags may be missing, repeated (the last segment wins), deeper or misspelt;
the file name itself counts as a segment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path tag keys, matched case-sensitively at the start of a segment.
TENANT_TAG = "OrgId"
SYNC_TAG = "SyncTs"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folder(path) -> Column:
    """First path segment: the source folder (e.g. invoices_v2)."""
    return F.substring_index(_col(path), "/", 1)


def relative_path(path) -> Column:
    """Path after the folder segment; empty when the path has no folder."""
    p = _col(path)
    pos = F.instr(p, "/")
    return F.when(pos > 0, p.substr(pos + 1, F.lit(1 << 30))).otherwise(F.lit(""))


def file_name(path) -> Column:
    """Last path segment."""
    return F.substring_index(_col(path), "/", -1)


def path_tag(rel_path, key: str) -> Column:
    """Text after ``key=`` in the last segment of ``rel_path`` that starts with it.

    Verbatim (leading zeros, blanks, '%' and further '=' kept); empty text is a
    value; null when no segment starts with ``key=``.
    """
    segments = F.concat(F.lit("/"), _col(rel_path))
    hits = F.regexp_extract_all(segments, F.lit(f"/{key}=([^/]*)"), F.lit(1))
    return F.try_element_at(hits, F.lit(-1))


def is_jsonl_name(name) -> Column:
    """File names ending in '.jsonl', case-sensitively; '_' and '.' prefixes allowed."""
    return _col(name).endswith(".jsonl")


def text_below(text, bound: str) -> Column:
    """True when text is non-empty and sorts below bound in binary order.

    Null and empty text are never below: files without a usable sync tag are
    always read.
    """
    t = _col(text)
    return F.coalesce((t != F.lit("")) & (t < F.lit(bound)), F.lit(False))
