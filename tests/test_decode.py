"""Decoding rules: which messages are accepted, what they decode to, and why others are not.

All message bodies below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from logbridge.operators.decode import decode_messages
from logbridge.spec import ITEM_SPEC
from tests.envelopes import envelopes


def decode_one(spark, value):
    rows = decode_messages(envelopes(spark, [value]), ITEM_SPEC).collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize(
    "value",
    [
        "{}",
        '{"itemId":"A","unknownField":1,"ItemLevel":5}',
        "{'itemId':'A','itemLevel':3}",
        '{"itemId":"A"} junk after the object',
        '{"itemId":"A","shortDsc":12}',
        '{"itemId":"A","shortDsc":true}',
        '{"itemId":"A","createDte":"2024-01-02T03:04"}',
        '{"itemId":"A","packQty":"1.5"}',
    ],
)
def test_accepted(spark, value):
    r = decode_one(spark, value)
    assert r["decodable"] and r["accepted"], r["error"]
    assert r["error"] is None


@pytest.mark.parametrize(
    "value,reason",
    [
        (None, "null value"),
        ("", "empty or blank value"),
        ("   ", "empty or blank value"),
        ("null", "not a well-formed JSON object"),
        ("5", "not a well-formed JSON object"),
        ("[]", "not a well-formed JSON object"),
        ('[{"itemId":"A"}]', "not a well-formed JSON object"),
        ('{"itemId":"A","shortDsc":"cut', "not a well-formed JSON object"),
        ("{itemId:1}", "not a well-formed JSON object"),
        ('{"itemId":"A","itemLevel":7.5}', "wrong type: item_level"),
        ('{"itemId":"A","supplierNo":3000000000}', "wrong type: supplier_no"),
        ('{"itemId":"A","deptId":true}', "wrong type: dept_id"),
        ('{"itemId":"A","createDte":"2024-01-02"}', "wrong type: create_dte"),
        ('{"itemId":"A","createDte":"2024-01-02 03:04:05"}', "wrong type: create_dte"),
        ('{"itemId":"A","createDte":"2024-01-02T03:04:05Z"}', "wrong type: create_dte"),
        ('{"itemId":"A","createDte":"2026-02-30T10:00:00"}', "wrong type: create_dte"),
        ('{"itemId":"A","actionInd":""}', "not one character: action_ind"),
        ('{"itemId":"A","legacyVatInd":"YN"}', "not one character: legacy_vat_ind"),
        ('{"itemId":"A","vatRate":100}', "decimal out of range: vat_rate"),
    ],
)
def test_rejected(spark, value, reason):
    r = decode_one(spark, value)
    assert not r["accepted"]
    assert r["error"] == reason


def test_integer_spellings(spark):
    r = decode_one(spark, '{"itemLevel":"7","prefix":7.0,"classId":1e2,"deptId":-0,"extractSeqNo":3000000000}')
    assert r["accepted"]
    assert (r["item_level"], r["prefix"], r["class_id"], r["dept_id"]) == (7, 7, 100, 0)
    assert r["extract_seq_no"] == 3000000000


def test_decimals_round_half_up(spark):
    r = decode_one(spark, '{"vatRate":1.23455,"packQty":"12.5","stdStaticMass":99999999999999.99994}')
    assert r["accepted"]
    assert r["vat_rate"] == Decimal("1.2346")
    assert r["pack_qty"] == Decimal("12.5000")
    assert r["std_static_mass"] == Decimal("99999999999999.9999")


def test_decimal_rounding_into_overflow_is_rejected(spark):
    r = decode_one(spark, '{"vatRate":99.99995}')
    assert r["error"] == "decimal out of range: vat_rate"


def test_times(spark):
    r = decode_one(
        spark, '{"createDte":"2024-01-02T03:04","lastUpdateDte":"2026-01-31T05:01:32.123456789"}'
    )
    assert r["accepted"]
    assert r["create_dte"] == dt.datetime(2024, 1, 2, 3, 4)
    assert r["last_update_dte"] == dt.datetime(2026, 1, 31, 5, 1, 32, 123456)


def test_last_of_repeated_field_wins_and_case_matters(spark):
    r = decode_one(spark, '{"itemId":"A","ItemLevel":9,"itemLevel":2,"itemLevel":3}')
    assert r["accepted"] and r["item_level"] == 3


def test_text_forms(spark):
    r = decode_one(spark, '{"itemId":" sku-1 ","shortDsc":1.50,"colourDsc":{"a":1}}')
    assert r["item_id"] == " sku-1 "
    assert r["short_dsc"] == "1.5"
    assert r["colour_dsc"] == '{"a":1}'


def test_invalid_utf8_becomes_replacement_characters(spark):
    r = decode_one(spark, b'{"itemId":"A","shortDsc":"caf\xe9\xff"}')
    assert r["accepted"]
    assert r["short_dsc"] == "caf��"


def test_text_length_limits_only_affect_acceptance(spark):
    at_limit = decode_one(spark, '{"shortDsc":"%s"}' % ("x" * 128))
    over = decode_one(spark, '{"shortDsc":"%s","catchWeightInd":"YN"}' % ("é" * 129))
    assert at_limit["accepted"]
    assert over["decodable"] and not over["accepted"]
    assert over["violations"] == ["catch_weight_ind", "short_dsc"]


def test_violations_name_every_broken_limit(spark):
    r = decode_one(spark, '{"vatRate":100,"actionInd":"","itemLongDesc":"%s"}' % ("d" * 256))
    assert r["violations"] == ["action_ind", "item_long_desc", "vat_rate"]
    broken = decode_one(spark, '{"itemLevel":"x","vatRate":100}')
    assert broken["violations"] is None


def test_envelope_columns_are_kept(spark):
    df = decode_messages(envelopes(spark, ['{"itemId":"A"}'], partition=2, start=40, key="k"), ITEM_SPEC)
    r = df.collect()[0]
    assert (r["key"], r["partition"], r["offset"], r["topic"]) == (b"k", 2, 40, "item_topic")


def test_one_parse_per_message(spark):
    df = decode_messages(envelopes(spark, ['{"itemId":"A"}']), ITEM_SPEC).filter("accepted").select("item_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_every_message_is_accepted_or_has_a_reason(spark, sf001):
    from logbridge.plans.log_jobs import decoded_log

    d = decoded_log(spark, sf001)
    bad = d.filter((F.col("accepted") & F.col("error").isNotNull()) | (~F.col("accepted") & F.col("error").isNull()))
    assert bad.count() == 0
