"""The Spark decoder against the plain-Python statement of the rules, on whole logs."""

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from logbridge.operators.decode import decode_messages
from logbridge.sources.tables import distinct_positions, read_log
from logbridge.spec import ITEM_SPEC
from tests.reference_decoder import decode


def expected(path):
    rows = pq.read_table(path).to_pylist()
    out = {}
    for r in rows:
        if r["topic"] == "item_topic":
            out[(r["partition"], r["offset"])] = decode(r["value"])
    return out


def norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_message_decodes_as_the_rules_say(spark, data_root, folder):
    path = os.path.join(data_root, folder, "item_messages.parquet")
    if not os.path.exists(path):
        pytest.skip("no table")
    want = expected(path)
    got = distinct_positions(decode_messages(read_log(spark, path, "item_topic"), ITEM_SPEC)).collect()
    assert len(got) == len(want)
    mismatches = []
    for r in got:
        e = want[(r["partition"], r["offset"])]
        for k in ("accepted", "decodable"):
            if r[k] != e[k]:
                mismatches.append((r["partition"], r["offset"], k, r[k], e[k], r["value_text"][:120] if r["value_text"] else None))
        if e["decodable"]:
            if list(r["violations"]) != e["violations"]:
                mismatches.append((r["partition"], r["offset"], "violations", r["violations"], e["violations"]))
            for f in ITEM_SPEC.fields:
                if f.kind == "char" and e[f.name] is None:
                    continue
                if norm(r[f.name]) != norm(e[f.name]):
                    mismatches.append((r["partition"], r["offset"], f.name, r[f.name], e[f.name]))
    assert not mismatches, mismatches[:10]
