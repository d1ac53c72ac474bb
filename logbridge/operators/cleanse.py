"""Row-level cleansing: typing, default filling, generated ids and times.

All of these are single projections built from the record spec; they work the
same on batch and streaming frames.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codec import conformed_columns
from ..spec import CURRENT_TIME, GENERATED_ID, ITEM_SPEC, RecordSpec


def conform_rows(df: DataFrame, spec: RecordSpec = ITEM_SPEC, zero_fill: bool = True) -> DataFrame:
    """Type rows to the spec: null integers become 0 (with ``zero_fill``),
    one-character columns keep their first character, an empty one becomes null."""
    return df.select(*conformed_columns(spec, zero_fill=zero_fill))


def default_value(f) -> Column:
    return F.lit(f.default).cast(f.spark_type)


def fill_defaults(df: DataFrame, spec: RecordSpec = ITEM_SPEC) -> DataFrame:
    """Replace nulls by each column's constant default; empty strings are kept.

    Columns without a constant default (including generated ids and times) are
    left as they are.
    """
    return df.withColumns(
        {f.name: F.coalesce(F.col(f"`{f.name}`"), default_value(f)) for f in spec.fields if f.has_constant_default}
    )


def position_uuid(seed: Column) -> Column:
    """Lower-case 8-4-4-4-12 hex id derived from a text seed.

    The same seed always gives the same id, so replays and task retries
    regenerate identical ids.
    """
    h = F.md5(seed)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def generated_id(column: str, position: list[str]) -> Column:
    """Id for a missing value of ``column`` in the message at ``position``."""
    return position_uuid(F.concat_ws("|", *[F.col(p).cast("string") for p in position], F.lit(column)))


def fill_ids(
    df: DataFrame,
    spec: RecordSpec = ITEM_SPEC,
    position: tuple[str, ...] = ("topic", "partition", "offset"),
) -> DataFrame:
    """Give each null generated-id column an id derived from the message position."""
    pos = list(position)
    return df.withColumns(
        {
            f.name: F.coalesce(F.col(f"`{f.name}`"), generated_id(f.name, pos))
            for f in spec.fields
            if f.default == GENERATED_ID
        }
    )


def as_time(now) -> Column:
    if now is None:
        return F.localtimestamp()
    if isinstance(now, Column):
        return now.cast("timestamp_ntz")
    if isinstance(now, _dt.datetime):
        return F.lit(now.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(str(now)).cast("timestamp_ntz")


def fill_times(df: DataFrame, spec: RecordSpec = ITEM_SPEC, now=None) -> DataFrame:
    """Set null current-time columns to ``now`` (a value, text or column;
    the session's local time when None)."""
    t = as_time(now)
    return df.withColumns(
        {f.name: F.coalesce(F.col(f"`{f.name}`"), t) for f in spec.fields if f.default == CURRENT_TIME}
    )


def fill_all(
    df: DataFrame,
    spec: RecordSpec = ITEM_SPEC,
    now=None,
    position: tuple[str, ...] = ("topic", "partition", "offset"),
) -> DataFrame:
    """Constant defaults, generated ids and current times in one go."""
    return fill_times(fill_ids(fill_defaults(df, spec), spec, position), spec, now)


def prefix_text(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Prepend a constant label to a text column; null stays null."""
    return df.withColumn(column, F.concat(F.lit(prefix), F.col(column)))
