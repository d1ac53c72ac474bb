"""Helpers that build small envelope frames for tests."""

import datetime as dt

ENVELOPE = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def envelope_rows(values, partition=0, start=0, key=None, topic="item_topic", step_seconds=60):
    """One envelope row per value (text, bytes or None) at consecutive offsets."""
    rows = []
    for i, v in enumerate(values):
        b = v.encode("utf-8") if isinstance(v, str) else v
        k = key.encode("utf-8") if isinstance(key, str) else key
        rows.append((k, b, topic, partition, start + i, T0 + dt.timedelta(seconds=step_seconds * i), 0))
    return rows


def envelopes(spark, values, **kw):
    return spark.createDataFrame(envelope_rows(values, **kw), ENVELOPE)
