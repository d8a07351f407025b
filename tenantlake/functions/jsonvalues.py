"""JSON line classification and typed access to parsed values.

A line is an *object line* when it is valid UTF-8 and, allowing surrounding
white space, exactly one JSON value that is an object. ``NaN``, ``Infinity``
and ``-Infinity`` count as numbers; a leading byte-order mark, trailing text or
a second value make the line malformed. Duplicate keys keep the last value
(``spark.sql.variant.allowDuplicateKeys``).

Parsing uses Spark's VARIANT type. Its parser stops after the first value and
ignores the rest, so a line is parsed inside ``{"r": ... }`` and also counted
inside ``[ ... ]``: a line passes both only when it is exactly one value.
Non-finite number tokens outside strings are rewritten first to numbers the
parser reads as +/-infinity (``1e999``) and as -0.0 (``-0e-999``, standing in
for NaN; :func:`json_double` turns it back into NaN).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds of JSON values, as reported per key.
KINDS = ("null", "boolean", "integer", "decimal", "string", "object", "array")

# Line classes, in the order they are tested.
BAD_ENCODING = "bad_encoding"
MALFORMED = "malformed"
NON_OBJECT = "non_object"
OBJECT = "object"

# A character that no JSON text holds.
MARK = "\u0001"
# A JSON string literal, written so that Java's regex engine does not recurse per character.
STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

# Numbers of up to 15 digits keep all of them as double. This finds longer ones and exponents of two digits or more;
# it begins at what may stand before a number, as most characters are then passed over at once.
LONG_NUMBER = r"[:,\[ \t]-?[0-9](?:[0-9.]{15}|[0-9.]*[eE][+-]?[0-9]{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _normalise_nonfinite(text: Column) -> Column:
    """Rewrite NaN / Infinity tokens outside string literals to parseable numbers."""
    marked = F.regexp_replace(text, f"({STRING})|(NaN|Infinity)", f"$1{MARK}$2")
    infinite = F.regexp_replace(marked, f"(?<![0-9.]){MARK}Infinity(?![0-9])", "1e999")
    not_a_number = F.regexp_replace(infinite, f"{MARK}NaN(?![0-9])", "-0e-999")
    return F.regexp_replace(not_a_number, MARK, "")


def parse_ready_text(value) -> Column:
    """The line text handed to the parser (non-finite tokens rewritten when present)."""
    v = _col(value)
    has_token = F.contains(v, F.lit("NaN")) | F.contains(v, F.lit("Infinity"))
    return F.when(has_token & ~F.contains(v, F.lit(MARK)), _normalise_nonfinite(v)).otherwise(v)


def wrapped_variant(text) -> Column:
    """The line parsed as the value of key ``r``; null when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit('{"r":'), _col(text), F.lit("}")))


def has_long_number(line) -> Column:
    """Whether a line's bytes may hold a number of more than 15 digits or with a large exponent, in a string or not."""
    return _col(line).cast("string").rlike(LONG_NUMBER)


def is_single_value(text) -> Column:
    """Whether ``[ text ]`` is an array of exactly one element."""
    return F.json_array_length(F.concat(F.lit("["), _col(text), F.lit("]"))).eqNullSafe(F.lit(1))


def line_class(valid_utf8, text, wrapped) -> Column:
    """'bad_encoding', 'malformed', 'non_object' or 'object' for one line."""
    t = _col(text)
    starts_object = F.ltrim(t, F.lit(" \t")).startswith("{")
    return (
        F.when(~_col(valid_utf8), F.lit(BAD_ENCODING))
        .when(_col(wrapped).isNull() | ~is_single_value(t), F.lit(MALFORMED))
        .when(starts_object, F.lit(OBJECT))
        .otherwise(F.lit(NON_OBJECT))
    )


def payload_map(wrapped) -> Column:
    """Top-level key -> value of an object line, as ``map<string, variant>``."""
    return F.try_variant_get(_col(wrapped), "$.r", "map<string,variant>")


def field(payload, key: str) -> Column:
    """Value of a top-level key (a variant), or null when the key is absent."""
    return _col(payload).getItem(key)


def _schema(v: Column, schema) -> Column:
    return F.schema_of_variant(v) if schema is None else _col(schema)


def with_fields(df, payload: str, fields: dict[str, str]):
    """Adds, per alias, the top-level value (variant) and its variant type text (``<alias>__t``).

    Typed accessors then read both columns, so each value's type is derived
    once instead of once per test.
    """
    values = {alias: _col(payload).getItem(key) for alias, key in fields.items()}
    df = df.withColumns(values)
    return df.withColumns({f"{alias}__t": F.schema_of_variant(F.col(alias)) for alias in fields})


def typed(alias: str) -> tuple[Column, Column]:
    """The (value, type text) pair :func:`with_fields` made for ``alias``."""
    return F.col(alias), F.col(f"{alias}__t")


def kind(value, schema=None) -> Column:
    """JSON kind of a variant value: null, boolean, integer, decimal, string, object or array.

    ``integer`` is a number written with no fraction or exponent; Spark keeps
    those as BIGINT, or as DECIMAL(p,0) beyond the range of a long.
    """
    v = _col(value)
    s = _schema(v, schema)
    huge_integer = s.like("DECIMAL(%,0)") & (
        F.abs(F.try_variant_get(v, "$", "decimal(38,0)")) >= F.expr("CAST('9223372036854775808' AS DECIMAL(38,0))")
    )
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", F.lit("null"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "BIGINT", F.lit("integer"))
        .when(huge_integer, F.lit("integer"))
        .when(s.startswith("DECIMAL") | (s == "DOUBLE") | (s == "FLOAT"), F.lit("decimal"))
        .when(s == "STRING", F.lit("string"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("other"))
    )


def _is_nan_stand_in(v: Column, s: Column) -> Column:
    d = F.try_variant_get(v, "$", "double")
    return (s == "DOUBLE") & (d.cast("string") == "-0.0")


def _is_number(s: Column) -> Column:
    return (s == "BIGINT") | s.startswith("DECIMAL") | (s == "DOUBLE") | (s == "FLOAT")


def json_double(value, schema=None) -> Column:
    """A JSON number as double (integers widened, NaN and infinities kept), else null."""
    v = _col(value)
    s = _schema(v, schema)
    return F.when(
        _is_number(s),
        F.when(_is_nan_stand_in(v, s), F.lit(float("nan"))).otherwise(F.try_variant_get(v, "$", "double")),
    )


def json_bigint(value, schema=None) -> Column:
    """A JSON integer that fits a long, else null (decimals are never truncated)."""
    v = _col(value)
    return F.when(_schema(v, schema) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def json_string(value, schema=None) -> Column:
    """A JSON string's text, else null."""
    v = _col(value)
    return F.when(_schema(v, schema) == "STRING", F.try_variant_get(v, "$", "string"))


def json_boolean(value, schema=None) -> Column:
    """A JSON boolean, else null."""
    v = _col(value)
    return F.when(_schema(v, schema) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def json_id(value, schema=None) -> Column:
    """An id given as a JSON integer or as a string of ASCII digits, as bigint."""
    v = _col(value)
    text = json_string(v, schema)
    from_text = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
    return F.coalesce(json_bigint(v, schema), from_text)


def json_instant(value, schema=None) -> Column:
    """An ISO-8601 date-time string as a timestamp (UTC unless it carries an offset); a time without a date is none."""
    text = _col(json_string(value, schema))
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("timestamp"))


# A decimal number written as text, e.g. "1234.50" or "-3e2".
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def json_decimal_amount(value, schema=None, scale: int = 10) -> Column:
    """A finite JSON number, or a string reading as a decimal number, as decimal(38, scale); null if it has no room there."""
    kind = f"decimal(38,{scale})"
    v = _col(value)
    s = _schema(v, schema)
    text = F.trim(json_string(v, s))
    return F.when(_is_number(s) & ~_is_nan_stand_in(v, s), F.try_variant_get(v, "$", kind)).when(
        text.rlike(NUMERIC_TEXT), text.try_cast(kind)
    )


def json_amount_double(value, schema=None) -> Column:
    """A JSON number (NaN and infinities kept), or numeric text, as double."""
    v = _col(value)
    s = _schema(v, schema)
    text = F.trim(json_string(v, s))
    return F.coalesce(json_double(v, s), F.when(text.rlike(NUMERIC_TEXT), text.try_cast("double")))


def json_text(value, schema=None) -> Column:
    """Compact JSON text of a value; strings are returned as their text."""
    v = _col(value)
    s = _schema(v, schema)
    d = F.try_variant_get(v, "$", "double")
    return (
        F.when(s == "STRING", F.try_variant_get(v, "$", "string"))
        .when((s == "DOUBLE") & _is_nan_stand_in(v, s), F.lit("NaN"))
        .when((s == "DOUBLE") & (d == F.lit(float("inf"))), F.lit("Infinity"))
        .when((s == "DOUBLE") & (d == F.lit(float("-inf"))), F.lit("-Infinity"))
        .otherwise(F.to_json(v))
    )
