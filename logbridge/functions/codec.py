"""Column expressions that turn records into JSON messages and back.

Everything here is a built-in Spark expression, so encoding and decoding run
inside the JVM, one projection per frame, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import RecordSpec
from .timestamps import to_iso_text

CORRUPT_COLUMN = "_corrupt_record"
# Decimals are read wide and narrowed afterwards, so an out-of-range value is
# detected instead of being silently lost.
WIDE_DECIMAL = T.DecimalType(38, 18)


def utf8_text(col: Column | str) -> Column:
    """Binary (or text) as UTF-8 text, invalid byte sequences replaced by U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def conformed_columns(spec: RecordSpec, zero_fill: bool = True, prefix: str = "") -> list[Column]:
    """Record columns typed to the spec.

    With ``zero_fill`` null integers become 0. One-character columns keep their
    first character and an empty string becomes null. Other values pass as they are.
    """
    out = []
    for f in spec.fields:
        c = F.col(f"{prefix}`{f.name}`") if prefix else F.col(f"`{f.name}`")
        c = c.cast(f.spark_type)
        if f.kind in ("int", "bigint") and zero_fill:
            c = F.coalesce(c, F.lit(0).cast(f.spark_type))
        elif f.kind == "char":
            c = F.when(F.length(c) > 0, F.substring(c, 1, 1))
        out.append(c.alias(f.name))
    return out


def _wire_value(f, c: Column) -> Column:
    return to_iso_text(c) if f.kind == "timestamp" else c


def dense_json(spec: RecordSpec) -> Column:
    """JSON object with every field of the spec, nulls written out.

    Expects conformed record columns in scope.
    """
    fields = [_wire_value(f, F.col(f"`{f.name}`")).alias(f.wire) for f in spec.fields]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def sparse_json(spec: RecordSpec) -> Column:
    """JSON object with only the non-null fields of the spec."""
    fields = [_wire_value(f, F.col(f"`{f.name}`")).alias(f.wire) for f in spec.fields]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def parse_schema(spec: RecordSpec) -> T.StructType:
    """Schema used to parse message text.

    Integers and times are read as text and converted afterwards, so ``"7"`` and
    ``7.0`` can count as 7 while ``7.5`` is rejected; decimals are read wide.
    """
    fields = []
    for f in spec.fields:
        t = WIDE_DECIMAL if f.kind == "decimal" else T.StringType()
        fields.append(T.StructField(f.wire, t, True))
    fields.append(T.StructField(CORRUPT_COLUMN, T.StringType(), True))
    return T.StructType(fields)
