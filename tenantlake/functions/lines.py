"""Splitting file content into lines, byte-exact.

Content is decoded as ISO-8859-1, which maps every byte to one character, so
splitting at CR, LF and CRLF and encoding back returns each line's exact bytes,
whatever encoding the file really uses. UTF-8 validity is then checked on the
bytes, and only valid lines are read as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_CHARSET = "ISO-8859-1"
# A line ends at CRLF, a lone CR or a lone LF.
LINE_BREAK = "\r\n|\r|\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_array(content) -> Column:
    """Lines of a binary ``content`` as byte-preserving text; a final break adds no line."""
    c = _col(content)
    plain = c.cast("string")  # looks at bytes only
    last = F.when(F.endswith(plain, F.lit("\r\n")), 2).when(F.endswith(plain, F.lit("\n")) | F.endswith(plain, F.lit("\r")), 1).otherwise(0)
    text = F.decode(F.substring(c, F.lit(1), F.octet_length(c) - last), BYTE_CHARSET)
    # Breaks are made alike by plain replacement, as a split at one character is much faster than at a pattern.
    alike = F.replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    body = F.when(F.contains(plain, F.lit("\r")), alike).otherwise(text)
    return F.when(F.octet_length(c) == 0, F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))


def line_bytes(latin_line) -> Column:
    """Exact bytes of a line taken from :func:`line_array`."""
    return F.encode(_col(latin_line), BYTE_CHARSET)


def is_valid_utf8(raw) -> Column:
    """Whether the bytes are well-formed UTF-8 (no overlongs, surrogates or truncation)."""
    return F.is_valid_utf8(_col(raw).cast("string"))


def utf8_text(raw, valid) -> Column:
    """The bytes read as UTF-8 text when valid (a byte-order mark is kept), else null."""
    return F.when(_col(valid), _col(raw).cast("string"))
