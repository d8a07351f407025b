"""Finding credentials in texts: known shapes, and strings that look random.

Known shapes are assignments to password-like names, access key ids and long hex
strings. Beyond them, long unbroken strings are scanned with a sliding window whose
Shannon entropy is kept up to date from character counts as the window moves; each
character class has its own limit, since random hex digits carry less entropy than
random letters and digits. Strings of lower-case letters only, or of upper-case letters
only, are not judged, as they are mostly words. An allow-list suppresses strings known to be harmless.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.words import text_slices
from tenantlake.session import configure_session

KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
LONG_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
WINDOW = 20
# Character classes, from narrow to wide, with the entropy in bits per character that a window must exceed.
CLASSES = [
    (re.compile(r"[0-9A-Fa-f]+"), 2.9),
    (re.compile(r"(?=.*[0-9])(?=.*[a-z])[a-z0-9]+"), 3.4),
    (re.compile(r"(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+"), 3.3),
    (re.compile(r"(?=.*[a-z])(?=.*[A-Z])[A-Za-z]+"), 3.6),
    (re.compile(r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_=-]+"), 3.8),
]
PART = re.compile(r"[A-Za-z0-9]{20,}")
# A word, a number, an abbreviation or a name in camel case, as paths, slugs and product names are made of.
_WORD = r"(?:[a-z]*(?:[A-Z][a-z]{2,}(?![a-z])|[0-9]{1,4}(?![0-9a-z]))+|[A-Z]?[a-z]+|[A-Z]{2,6}|[a-z]{1,2}[0-9]{1,2})"
# Harmless strings: UUIDs, placeholders, and what is made of words.
ALLOWED = (
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"(?i:.*(?:example|placeholder|changeme|xxxx).*)",
    rf"[/_=-]*{_WORD}(?:[/_=-]+{_WORD})*[/_=-]*",
    r"(?:[a-z]+|[A-Z]+)[0-9]{1,4}",
)


def looks_random(string: str, limit: float) -> int | None:
    """Start of the first window of ``string`` whose entropy exceeds ``limit``."""
    counts: dict[str, int] = {}
    weight = lambda n: n * math.log2(n) if n else 0.0
    total = 0.0
    for i, c in enumerate(string):
        n = counts.get(c, 0)
        total += weight(n + 1) - weight(n)
        counts[c] = n + 1
        if i >= WINDOW:
            old = string[i - WINDOW]
            total += weight(counts[old] - 1) - weight(counts[old])
            counts[old] -= 1
        if i >= WINDOW - 1 and math.log2(WINDOW) - total / WINDOW > limit:
            return i - WINDOW + 1
    return None


def random_span(string: str) -> tuple[int, int] | None:
    """Where the key in ``string`` stands, by the limit of its character class: all of it, less a name that is assigned to."""
    limit = next((limit for letters, limit in CLASSES if letters.fullmatch(string)), None)
    first = limit and looks_random(string, limit)
    if first is None:
        return None
    name = string.rfind("=", 0, max(first + 1, len(string) // 2)) + 1
    return (name, len(string)) if len(string) - name >= WINDOW else (0, len(string))


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret in ``text``, in order; kind is a position in KINDS."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    for run in LONG_RUN.finditer(text):
        at, string = run.start(), run[0]
        known = [(at + m.start(), 1, at + m.end()) for m in ACCESS.finditer(string) if len(m[0]) >= 20]
        known += [(at + m.start(), 2, at + m.end()) for m in HEX.finditer(string) if len(m[0]) >= 24]
        found += known
        if any(s <= at < e for s, k, e in found if k == 0) or not known and allowed.fullmatch(string):
            continue
        if not known and (span := random_span(string)):
            found.append((at + span[0], 3, at + span[1]))
            continue
        for part in PART.finditer(string):  # a key may follow a name, a prefix or another key
            start, end = at + part.start(), at + part.end()
            taken = any(s < end and start < e for s, _, e in known)
            if part[0] != string and not taken and not allowed.fullmatch(part[0]) and (span := random_span(part[0])):
                found.append((start + span[0], 3, start + span[1]))
    return sorted(found)


def _found(allowed: tuple[str, ...], mask: str):
    """For each batch: the batch, the secrets of its texts, and the masked texts."""

    def run(batches):
        harmless = re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)")
        for batch in text_slices(batches):
            spans, masked = [], []
            for text in batch["text"].to_pylist():
                hits = find_secrets(text, harmless)
                out, at = [], 0
                for start, _, end in hits:
                    if start >= at:
                        out += [text[at:start], mask]
                    at = max(at, end)
                spans.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in hits])
                masked.append("".join([*out, text[at:]]) if hits else text)
            yield batch, spans, masked

    return run


def scan_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """The secrets in every text.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id`` and
    ``secrets``, an array of (kind, start, end) in characters from 0 with an exclusive
    end, ordered by start, then kind. Strings that match one of the ``allowed`` patterns
    as a whole are not judged by entropy; known shapes are always reported. Null texts
    have no secrets, and each repeated row gets its own result.
    """
    configure_session(docs.sparkSession)
    find = _found(allowed, "")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch, spans, _ in find(batches):
            yield pa.record_batch({"doc_id": batch["doc_id"], "secrets": pa.array(spans, kind)})

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return named.mapInArrow(run, "doc_id long, secrets array<struct<kind string, start long, end long>>")


def mask_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and columns stay, null texts too."""
    configure_session(docs.sparkSession)
    find = _found(allowed, mask)

    def run(batches):
        for batch, _, masked in find(batches):
            yield pa.record_batch({"text": pa.array(masked, pa.string()), "_row": batch["_row"]})

    rows = docs.select("text", F.struct(*docs.columns).alias("_row"))
    done = rows.mapInArrow(run, rows.schema)
    masked = F.when(F.col("_row.text").isNotNull(), F.col("text"))
    return done.select(*(masked.alias(c) if c == "text" else F.col("_row").getField(c).alias(c) for c in docs.columns))
