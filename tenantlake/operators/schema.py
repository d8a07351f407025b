"""Schema inference and typed payload columns for undeclared JSON records.

Types merge per key over all values: integers stay bigint, integers with
decimals become double, only strings string, only booleans boolean, objects
a struct of all keys seen (fields in binary name order, merged the same
way), arrays an array of the merged element type; a key that only ever holds
null (or empty arrays) is string (array<string>), and any other mix is string.
Spark's ``schema_of_variant_agg`` does the merging as a mergeable aggregate;
its variant type names are mapped onto table types here.
"""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DecimalType, DoubleType, FloatType, LongType, NullType, StringType, StructField, StructType, VariantType,
)

from tenantlake.functions import jsonvalues as J
from tenantlake.sources.landing import LINEAGE_COLUMNS

_QUOTED = re.compile(r"`(?:[^`]|``)*`")
# Variant type names (never followed by ':' as a field name is) and their table types.
_TYPE_MAP = [
    (re.compile(r"\bOBJECT<(?!:)"), "STRUCT<"),
    (re.compile(r"\bDECIMAL\(\d+,\d+\)(?!:)"), "DOUBLE"),
    (re.compile(r"\b(?:VOID|VARIANT)\b(?!:)"), "STRING"),
    (re.compile(r"\bFLOAT\b(?!:)"), "DOUBLE"),
    (re.compile(r"\b(?:DATE|TIMESTAMP|TIMESTAMP_NTZ|BINARY|UUID)\b(?!:)"), "STRING"),
]


def _parse(variant_schema: str, type_map: list[tuple[re.Pattern, str]]) -> DataType:
    names: list[str] = []

    def hide(m: re.Match) -> str:
        names.append(m.group(0))
        return f"`\u0000{len(names) - 1}`"

    text = _QUOTED.sub(hide, variant_schema)
    for pattern, replacement in type_map:
        text = pattern.sub(replacement, text)
    return DataType.fromDDL(re.sub(r"`\u0000(\d+)`", lambda m: names[int(m.group(1))], text))


def table_type(variant_schema: str) -> DataType:
    """The table type for a ``schema_of_variant`` type text."""
    return _parse(variant_schema, _TYPE_MAP)


def is_lineage_name(key: Column) -> Column:
    return F.lower(key).isin(*LINEAGE_COLUMNS)


def key_schemas(objects: DataFrame) -> DataFrame:
    """(column, variant_schema) per top-level payload key, lineage-like keys left out."""
    entries = objects.select(F.explode("payload").alias("column", "_v")).where(~is_lineage_name(F.col("column")))
    return entries.groupBy("column").agg(F.schema_of_variant_agg("_v").alias("variant_schema"))


def infer_payload_schema(objects: DataFrame) -> StructType:
    """Payload columns of the records, sorted by key in binary order."""
    rows = key_schemas(objects).collect()
    fields = sorted(((r["column"], table_type(r["variant_schema"])) for r in rows), key=lambda kv: kv[0].encode())
    check_case_collisions([name for name, _ in fields])
    return StructType([StructField(name, _storable(t), True) for name, t in fields])


def check_case_collisions(names: list[str]) -> None:
    seen: dict[str, str] = {}
    for n in names:
        low = n.lower()
        if low in seen and seen[low] != n:
            raise ValueError(f"payload keys {seen[low]!r} and {n!r} differ only by case")
        seen[low] = n


def _storable(t: DataType) -> DataType:
    """Parquet cannot store a struct without fields; keep such values as JSON text."""
    if isinstance(t, StructType):
        if not t.fields:
            return StringType()
        return StructType([StructField(f.name, _storable(f.dataType), True) for f in t.fields])
    if isinstance(t, ArrayType):
        return ArrayType(_storable(t.elementType), True)
    return t

def ddl(t: DataType) -> str:
    """A type as SQL text, with field names quoted."""
    if isinstance(t, StructType):
        return "struct<" + ",".join(f"`{f.name.replace('`', '``')}`:{ddl(f.dataType)}" for f in t.fields) + ">"
    return f"array<{ddl(t.elementType)}>" if isinstance(t, ArrayType) else t.simpleString()


def typed_value(value: Column, data_type: DataType) -> Column:
    """A payload value as ``data_type``; top-level numbers keep NaN, strings hold JSON text."""
    if isinstance(data_type, DoubleType):
        return J.json_double(value)
    if isinstance(data_type, StringType):
        return F.when(F.schema_of_variant(value) != "VOID", J.json_text(value))
    return F.try_variant_get(value, "$", ddl(data_type))


# --- Tables whose records change over time -------------------------------------------------
#
# What one load holds under a key is summed up as a type of its own ("seen"): DECIMAL(p,s) for
# numbers with a fraction, NullType for nothing but nulls, VariantType for a mix. The column's
# type ("held") is set by the first load and only gains nested fields.

# Sums up integers of which some have more than 64 bits.
HUGE = DecimalType(38, 0)
# Loads times keys that a task sums up without sorting; each takes a type's few hundred bytes.
GROUPS_IN_MEMORY = 50_000


@lru_cache(maxsize=10_000)
def seen_type(variant_schema: str) -> DataType:
    """The type that sums up values, from a ``schema_of_variant`` text; many loads hold the same ones."""
    return _parse(variant_schema, [_TYPE_MAP[0]])


def merged(a: DataType, b: DataType) -> DataType:
    """What sums up the values of both."""
    if a == b or isinstance(b, NullType):
        return a
    if isinstance(a, NullType):
        return b
    if isinstance(a, StructType) and isinstance(b, StructType):
        fields = {f.name: f.dataType for f in a.fields}
        for f in b.fields:
            fields[f.name] = merged(fields.get(f.name, NullType()), f.dataType)
        return StructType([StructField(n, t) for n, t in fields.items()])
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(merged(a.elementType, b.elementType))
    numbers = (LongType, DecimalType, DoubleType)
    return DoubleType() if isinstance(a, numbers) and isinstance(b, numbers) else VariantType()


def column_type(seen: DataType) -> DataType:
    """The column type for values first seen so."""
    if seen == HUGE:
        return LongType()
    if isinstance(seen, StructType):
        return StructType([StructField(f.name, column_type(f.dataType)) for f in _distinct(seen.fields)]) if seen.fields else StringType()
    if isinstance(seen, ArrayType):
        return ArrayType(column_type(seen.elementType))
    if isinstance(seen, (LongType, BooleanType)):
        return seen
    return DoubleType() if isinstance(seen, (DecimalType, DoubleType, FloatType)) else StringType()


def _distinct(fields: list[StructField]) -> list[StructField]:
    """Fields whose names differ by more than case, as a table needs them; the first of others stays."""
    return list({f.name.lower(): f for f in reversed(sorted(fields, key=lambda f: f.name.encode()))}.values())[::-1]


def grown(held: DataType, seen: DataType) -> DataType:
    """The column type with the nested fields that are new in ``seen``; nothing else changes."""
    if isinstance(held, StructType) and isinstance(seen, StructType):
        new = {f.name: f.dataType for f in seen.fields}
        fields = [StructField(f.name, grown(f.dataType, new.get(f.name, NullType()))) for f in held.fields]
        known = {f.name.lower() for f in fields}
        return StructType(fields + [StructField(f.name, column_type(f.dataType)) for f in _distinct(seen.fields) if f.name.lower() not in known])
    if isinstance(held, ArrayType) and isinstance(seen, ArrayType):
        return ArrayType(grown(held.elementType, seen.elementType))
    return held


def surely_fits(held: DataType, seen: DataType) -> bool:
    """Whether every value summed up by ``seen`` keeps all it says in a column of type ``held``."""
    if isinstance(seen, NullType):
        return True
    if isinstance(held, StructType) and isinstance(seen, StructType):
        types = {f.name: f.dataType for f in held.fields}
        return all(f.name in types and surely_fits(types[f.name], f.dataType) for f in seen.fields)
    if isinstance(held, ArrayType) and isinstance(seen, ArrayType):
        return surely_fits(held.elementType, seen.elementType)
    if isinstance(held, DoubleType):
        return isinstance(seen, DecimalType) and seen.precision <= 15
    return held == seen


def fits_if_short(held: DataType, seen: DataType) -> bool:
    """Whether values summed up by ``seen`` can only fail to fit ``held`` for numbers with many digits or a large exponent."""
    if isinstance(held, StructType) and isinstance(seen, StructType):
        types = {f.name: f.dataType for f in held.fields}
        return all(f.name in types and fits_if_short(types[f.name], f.dataType) for f in seen.fields)
    if isinstance(held, ArrayType) and isinstance(seen, ArrayType):
        return fits_if_short(held.elementType, seen.elementType)
    numbers = (LongType, DecimalType, DoubleType)
    return surely_fits(held, seen) or isinstance(held, (DoubleType, StringType)) and isinstance(seen, numbers)


def plainly_read(held: DataType, seen: DataType) -> bool:
    """Whether a cast reads values summed up by ``seen`` right if they fit: without NaN, and without numbers for text."""
    if isinstance(held, StructType) and isinstance(seen, StructType):
        types = {f.name: f.dataType for f in seen.fields}
        return all(plainly_read(f.dataType, types.get(f.name, NullType())) for f in held.fields)
    if isinstance(held, ArrayType) and isinstance(seen, ArrayType):
        return plainly_read(held.elementType, seen.elementType)
    return surely_fits(held, seen) or isinstance(held, (LongType, DoubleType)) and isinstance(seen, (LongType, DecimalType))


def _part(v: Column, name: str) -> Column:
    """A field of an object."""
    if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        return F.try_variant_get(v, f"$.{name}", "variant")
    return F.try_variant_get(v, "$", "map<string,variant>").getItem(name)


def fitting_value(v: Column, held: DataType, seen: DataType) -> Column:
    """A value that fits ``held``, as that type."""
    if plainly_read(held, seen):
        return typed_value(v, held)
    if isinstance(held, StructType):
        known = {f.name: f.dataType for f in seen.fields} if isinstance(seen, StructType) else {}
        other = NullType() if isinstance(seen, StructType) else VariantType()
        fields = [fitting_value(_part(v, f.name), f.dataType, known.get(f.name, other)).alias(f.name) for f in held.fields]
        return F.when(F.schema_of_variant(v).startswith("OBJECT"), F.struct(*fields))
    if isinstance(held, ArrayType):
        inner = seen.elementType if isinstance(seen, ArrayType) else VariantType()
        return F.transform(F.try_variant_get(v, "$", "array<variant>"), lambda e: fitting_value(e, held.elementType, inner))
    if not isinstance(held, StringType):
        return typed_value(v, held)
    kind, text = F.schema_of_variant(v), J.json_text(v)
    whole = kind.startswith("DECIMAL") & ~F.contains(text, F.lit(".")) & (F.abs(J.json_double(v, kind)) < 2.0**63)  # 12.0 is kept as 12
    return F.when(whole, F.concat(text, F.lit(".0"))).when(kind != "VOID", text)


def fits(v: Column, held: DataType, seen: DataType) -> Column:
    """Whether a value says as ``held`` all that it says in JSON.

    Integers fit bigint if they have no more than 64 bits, and double if it holds them exactly.
    Numbers with a fraction or an exponent, NaN and infinities fit double as long as no digit is
    lost. Strings hold every scalar as its JSON text. Objects and arrays fit if all their parts do.
    """
    if surely_fits(held, seen):
        return F.lit(True)
    kind = F.schema_of_variant(v)
    if isinstance(held, StructType):
        known = {f.name: f.dataType for f in seen.fields} if isinstance(seen, StructType) else {}
        other = NullType() if isinstance(seen, StructType) else VariantType()
        ok = kind.startswith("OBJECT")
        for f in held.fields:
            if not surely_fits(f.dataType, known.get(f.name, other)):
                ok = ok & fits(_part(v, f.name), f.dataType, known.get(f.name, other))
        names = [f.name for f in held.fields]
        if set(known) - set(names) or not known:
            ok = ok & (F.size(F.array_except(F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")), F.array(*map(F.lit, names)))) == 0)
    elif isinstance(held, ArrayType):
        inner = seen.elementType if isinstance(seen, ArrayType) else VariantType()
        ok = kind.startswith("ARRAY") & F.forall(F.try_variant_get(v, "$", "array<variant>"), lambda e: fits(e, held.elementType, inner))
    elif isinstance(held, (LongType, BooleanType)):
        ok = kind == ("BIGINT" if isinstance(held, LongType) else "BOOLEAN")
    else:
        double = F.try_variant_get(v, "$", "double")
        uncut = (F.abs(double) < 1e38) | (F.abs(double) == float("inf"))  # integers of over 38 digits are read as double
        if isinstance(held, DoubleType):
            exact = double.try_cast("decimal(38,18)") == F.try_variant_get(v, "$", "decimal(38,18)")
            ok = F.when(kind == "DOUBLE", uncut).otherwise(((kind == "BIGINT") | kind.startswith("DECIMAL")) & F.coalesce(exact, F.lit(False)))
        else:
            ok = ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY") & ((kind != "DOUBLE") | uncut)
    return v.isNull() | (kind == "VOID") | ok


def lineage_columns() -> list[Column]:
    return [
        F.col("org_id").alias("_org_id"),
        F.col("sync_ts").alias("_sync_ts"),
        F.col("file_name").alias("_source_file_name"),
        F.col("_source_full"),
    ]


OBJECT, ARRAY, SCALAR = "object", "array", "scalar"
# Comments of columns that aren't named as their key: those for values that did not fit, and keys whose name was taken.
_DIVERTED, _KEY = "does not fit: ", "key: "


class PayloadColumns:
    """The payload columns of a table as loads find and leave them."""

    def __init__(self, fields: list[StructField], reserved: set[str]):
        self.reserved = {name.lower() for name in reserved}
        self.types: dict[str, DataType] = {}
        self.names: dict[str, str] = {}
        self.diverted: dict[str, str] = {}
        self.added: list[tuple[str, object]] = []
        for f in fields:
            comment = f.metadata.get("comment", "")
            if comment.startswith(_DIVERTED):
                self.diverted[comment[len(_DIVERTED) :]] = f.name
            else:
                key = comment[len(_KEY) :] if comment.startswith(_KEY) else f.name
                self.names[key], self.types[key] = f.name, f.dataType

    def _free(self, name: str, keys: set[str]) -> str:
        taken = self.reserved | {n.lower() for n in (*self.names.values(), *self.diverted.values(), *keys)}
        while name.lower() in taken:
            name += "_"
        return name

    def declare(self, schema: StructType) -> None:
        """Make room for keys whose types are known before their records come."""
        for f in schema.fields:
            if f.name not in self.types:
                self.types[f.name], self.names[f.name] = f.dataType, self._free(f.name, set())

    def take(self, load: object, seen: dict[str, dict[str, DataType]]) -> None:
        """Make room for the keys of one load, given what it holds under each by shape of value."""
        check_case_collisions([*self.types, *seen])
        for key in sorted(seen, key=str.encode):
            shapes = {s: t for s, t in seen[key].items() if not isinstance(t, NullType)}
            if key in self.types:
                for t in shapes.values():
                    self.types[key] = grown(self.types[key], t)
                continue
            self.types[key] = column_type(next(iter(shapes.values()))) if len(shapes) == 1 else StringType()
            self.names[key] = self._free(key, set())
            self.added.append((self.names[key], load))

    def divert(self, load: object, keys: list[str]) -> None:
        """Make room for values of these keys that do not fit."""
        for key in sorted(set(keys) - set(self.diverted), key=str.encode):
            self.diverted[key] = self._free(f"{key}_raw", set(self.types))
            self.added.append((self.diverted[key], load))

    def fields(self) -> list[StructField]:
        columns = {name: StructField(name, self.types[key], True, {"comment": _KEY + key} if name != key else {}) for key, name in self.names.items()}
        columns |= {name: StructField(name, StringType(), True, {"comment": _DIVERTED + key}) for key, name in self.diverted.items()}
        return list(columns.values())


def seen_in_loads(objects: DataFrame, load: str) -> dict[object, dict[str, dict[str, DataType]]]:
    """Load -> key -> shape of value (object, array or scalar) -> what the load holds there."""
    entries = objects.select(load, F.explode("payload").alias("key", "_v")).where(~is_lineage_name(F.col("key")))
    entries = entries.withColumn("_kind", F.schema_of_variant("_v"))
    kind = F.col("_kind")
    shape = F.when(kind.startswith("OBJECT"), OBJECT).when(kind.startswith("ARRAY"), ARRAY).otherwise(SCALAR)
    huge = F.max(kind.startswith("DECIMAL") & (J.kind("_v", kind) == "decimal") | (kind == "DOUBLE")).alias("fraction")
    out: dict = {}
    for r in _with_many_groups(entries.groupBy(load, "key", shape.alias("shape")).agg(F.schema_of_variant_agg("_v").alias("s"), huge)):
        whole = isinstance(t := seen_type(r["s"]), DecimalType) and not r["fraction"]  # integers of over 64 bits among others
        out.setdefault(r[load], {}).setdefault(r["key"], {})[r["shape"]] = HUGE if whole else t
    return out


def _with_many_groups(summed: DataFrame) -> list[Row]:
    """Rows of an aggregate with small results, which Spark would otherwise sort all values for from 128 groups on."""
    conf, name = summed.sparkSession.conf, "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    before = conf.get(name)
    conf.set(name, str(GROUPS_IN_MEMORY))
    try:
        return summed.collect()
    finally:
        conf.set(name, before)


def misfit(columns: PayloadColumns, key: str, shapes: dict[str, DataType]) -> Column | None:
    """Whether a key's value does not fit its column; None if all values summed up by ``shapes`` surely do."""
    v, held = J.field("payload", key), columns.types[key]
    own = _shape(held)
    if any(shape != own and not isinstance(t, NullType) for shape, t in shapes.items()):
        return ~fits(v, held, VariantType() if own == SCALAR else shapes.get(own, NullType())) | (
            v.isNotNull() & (F.schema_of_variant(v) != "VOID") & ~_has_shape(F.schema_of_variant(v), own)
        )
    if surely_fits(held, shapes.get(own, NullType())):
        return None
    test = ~fits(v, held, shapes[own])
    # Text holds scalars of all kinds. Most lines have short numbers only, which a look at the line tells without reading values.
    short = fits_if_short(held, shapes[own]) or own == SCALAR and isinstance(held, StringType)
    # A condition keeps Spark from working out parts of the test beforehand, as it does for both sides of an "and".
    return F.when(J.has_long_number("raw_line"), test).otherwise(F.lit(False)) if short else test


def payload_value(columns: PayloadColumns, key: str, shapes: dict[str, DataType]) -> Column:
    """A key's value for its column, right if it fits there."""
    held = columns.types[key]
    return fitting_value(J.field("payload", key), held, shapes.get(_shape(held), NullType()))


def _shape(held: DataType) -> str:
    return OBJECT if isinstance(held, StructType) else ARRAY if isinstance(held, ArrayType) else SCALAR


def _has_shape(kind: Column, shape: str) -> Column:
    if shape == SCALAR:
        return ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY")
    return kind.startswith(shape.upper())
