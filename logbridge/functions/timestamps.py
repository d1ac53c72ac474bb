"""Zoneless ISO-8601 text for timestamp columns.

Messages carry times as ``yyyy-MM-ddTHH:mm:ss`` plus a fraction with only the
digits it needs (``03:04:00``, ``03:04:10.12``, ``03:04:10.000001``). Parsing
accepts that shape with or without seconds and with up to nine fraction digits
(cut to microseconds), and rejects a date alone, a space separator, a zone
suffix and impossible dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"


def to_iso_text(col: Column | str) -> Column:
    """Timestamp (NTZ) to ISO text with seconds and only the needed fraction digits."""
    c = F.col(col) if isinstance(col, str) else col
    # A cast never passes through the session's time zone, unlike date_format.
    return F.replace(c.cast("string"), F.lit(" "), F.lit("T"))


def parse_iso_text(col: Column | str) -> Column:
    """ISO text to TIMESTAMP_NTZ; null for text of any other shape or an impossible date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_LOCAL_PATTERN), c.try_cast("timestamp_ntz"))


def iso_timestamps(df, columns, direction: str = "out", suffix: str = ""):
    """Convert timestamp columns to text (``out``) or text columns back (``in``).

    With a ``suffix`` the converted value is added as a new column named
    ``<column><suffix>``; otherwise the column is replaced in place.
    """
    conv = to_iso_text if direction == "out" else parse_iso_text
    if direction not in ("out", "in"):
        raise ValueError("direction must be 'out' or 'in'")
    return df.withColumns({f"{c}{suffix}": conv(c) for c in columns})
