"""Repeatable random values for generated tenant rows.

Every random field is a hash of (seed, tenant, row number, field), so the same
seed gives the same rows under any partitioning, and the same rule is easy to
evaluate outside Spark (MD5 of the text key). Amounts are drawn in whole
cents, so no float rounding is involved.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_LETTERS = 8
# Values are whole cents in [0, 1000.00].
CENT_RANGE = 100001
ISO_MICROS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def _key(seed, org_id: Column, row: Column, field: str) -> Column:
    seed_text = seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))
    return F.concat_ws("|", seed_text, org_id.cast("string"), row.cast("string"), F.lit(field))


def _hex_int(hex_digits: Column) -> Column:
    return F.conv(hex_digits, 16, 10).cast("bigint")


def random_id(seed, org_id: Column, row: Column) -> Column:
    """Eight lowercase letters, one per byte of MD5(key); not guaranteed unique."""
    digest = F.md5(_key(seed, org_id, row, "id"))
    letters = [
        F.char(F.lit(97) + F.pmod(_hex_int(F.substring(digest, 2 * k + 1, 2)), F.lit(26)))
        for k in range(ID_LETTERS)
    ]
    return F.concat(*letters)


def uniform_value(seed, org_id: Column, row: Column) -> Column:
    """A multiple of 0.01 in [0, 1000], from the first 32 bits of MD5(key)."""
    digest = F.md5(_key(seed, org_id, row, "value"))
    return (F.pmod(_hex_int(F.substring(digest, 1, 8)), F.lit(CENT_RANGE)) / F.lit(100)).cast("double")


def sequential_id(row: Column) -> Column:
    return F.format_string("id_%d", row)


def iso_utc(ts: Column) -> Column:
    """A timestamp as ISO-8601 text with six fractional digits and a +00:00 offset (session in UTC)."""
    return F.date_format(ts, ISO_MICROS_UTC)


def python_random_id(seed, org_id: str, row: int) -> str:
    """The same id as :func:`random_id`, computed in Python."""
    digest = hashlib.md5(f"{seed}|{org_id}|{row}|id".encode()).hexdigest()
    return "".join(chr(97 + int(digest[2 * k : 2 * k + 2], 16) % 26) for k in range(ID_LETTERS))


def python_uniform_value(seed, org_id: str, row: int) -> float:
    """The same value as :func:`uniform_value`, computed in Python."""
    digest = hashlib.md5(f"{seed}|{org_id}|{row}|value".encode()).hexdigest()
    return (int(digest[:8], 16) % CENT_RANGE) / 100
