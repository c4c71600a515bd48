"""Decoding, quarantine, encoding and routing of message payloads."""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopflow.functions.wire import encode_json, payload_problem, with_decoded
from shopflow.operators.events import decode_events
from shopflow.schemas import PURCHASE_SCHEMA, VIEW_SCHEMA
from tests.helpers import wire_rows

# Made-up view event used as a template by the tests below.
VIEW = {
    "timestamp": "2026-03-02 10:00:00",
    "event": "view",
    "ip": "192.0.2.5",
    "user_id": "u1",
    "product_id": "SKU-1",
    "product_name": "wool jacket",
    "product_price": 19.99,
    "product_category": "jackets",
    "currency": "USD",
    "product_section": "WOMAN",
    "response_code": 200,
    "device_type": "mobile",
    "os": "Android",
    "browser": "Firefox",
}


def _decode(spark, payloads, schema=VIEW_SCHEMA):
    rows = [("shop-view", 0, i, None, None, p) for i, p in enumerate(payloads)]
    df = with_decoded(wire_rows(spark, rows), "payload", schema, keep=["kafka_offset"])
    return {r["kafka_offset"]: r for r in df.collect()}


def test_good_payload_decodes_every_field(spark):
    row = _decode(spark, [VIEW])[0]
    assert row["timestamp"] == datetime(2026, 3, 2, 10, 0, 0)
    assert row["product_price"] == 19.99
    assert row["response_code"] == 200
    assert row["browser"] == "Firefox"


def test_field_level_problems_null_only_that_field(spark):
    cases = [
        {**VIEW, "extra": 1},  # unknown key ignored
        {k: v for k, v in VIEW.items() if k != "product_category"},  # missing key
        {**VIEW, "product_id": 12345},  # number in a text field keeps its text
        {**VIEW, "timestamp": "05/03/2026 10:11"},  # unparseable time
        {**VIEW, "product_price": "abc"},  # text in a double field
        {**VIEW, "response_code": "200"},
        {**VIEW, "response_code": 200.0},
        {**VIEW, "timestamp": 1700000000},  # a number is not wall-clock text
    ]
    got = _decode(spark, cases)
    assert got[0]["browser"] == "Firefox" and got[0]["response_code"] == 200
    assert got[1]["product_category"] is None and got[1]["response_code"] == 200
    assert got[2]["product_id"] == "12345"
    assert got[3]["timestamp"] is None and got[3]["ip"] == "192.0.2.5"
    assert got[4]["product_price"] is None and got[4]["response_code"] == 200
    assert got[5]["response_code"] is None and got[5]["ip"] == "192.0.2.5"
    assert got[6]["response_code"] is None
    assert got[7]["timestamp"] is None


def test_not_one_object_gives_all_nulls(spark):
    # Deliberately broken payloads, made up for the test.
    bad = [None, "", "   ", '{"timestamp": "2026-03-02 10:00:00", "event": "vi', "heartbeat ok", "[" + '{"event": "view"}' + "]", "12",
           '"text"', "{'event': 'view'}", '{"event": "view"} trailing', '{"event":"view"}],"x":[1', '{"event":"view"},"x":1', '{"event":"view"}],"x":[{}']
    got = _decode(spark, bad)
    for offset, row in got.items():
        assert all(row[f.name] is None for f in VIEW_SCHEMA.fields), bad[offset]


def test_whitespace_around_object_and_empty_object(spark):
    got = _decode(spark, [" \n" + '{"event": "view", "response_code": 200}' + " \r\n", "{}"])
    assert got[0]["event"] == "view" and got[0]["response_code"] == 200
    assert all(got[1][f.name] is None for f in VIEW_SCHEMA.fields)


def test_purchase_fields_by_name_not_position(spark):
    payload = {**VIEW, "event": "purchase", "response_code": 200, "quantity": 3, "total_amount": 59.97,
               "payment_method": "card_1", "shipping_method": "ship_0", "shipping_cost": 7}
    row = _decode(spark, [payload], PURCHASE_SCHEMA)[0]
    assert (row["quantity"], row["response_code"], row["shipping_cost"]) == (3, 200, 7)
    assert row["total_amount"] == 59.97


def test_decode_events_keeps_topics_apart(spark):
    purchase_like_view = {**VIEW, "quantity": 4}
    rows = [("shop-view", 0, 1, None, None, purchase_like_view), ("shop-purchase", 0, 1, None, None, {**VIEW, "quantity": 4}),
            ("other", 0, 1, None, None, VIEW)]
    out = decode_events(wire_rows(spark, rows), ["quantity", "browser"]).collect()
    by_topic = {r["topic"]: r for r in out}
    assert set(by_topic) == {"shop-view", "shop-purchase"}
    assert by_topic["shop-view"]["quantity"] is None
    assert by_topic["shop-purchase"]["quantity"] == 4


def test_payload_problem_reasons(spark):
    # Deliberately broken payloads, made up for the test.
    payloads = [None, "", '{"a": 1', "plain text", "[1, 2]", '{"a":1}],"x":[1', "{}", ' {"a": [1, {"b": []}]} ', '{"response_code": "200"}']
    rows = [("shop-view", 0, i, None, None, p) for i, p in enumerate(payloads)]
    df = wire_rows(spark, rows).select("kafka_offset", payload_problem(F.col("payload")).alias("r"))
    got = {r["kafka_offset"]: r["r"] for r in df.collect()}
    assert [got[i] for i in range(len(payloads))] == [
        "missing", "missing", "malformed", "malformed", "malformed", "malformed", None, None, None,
    ]


def test_encode_then_decode_restores_fields(spark):
    # Made-up values with quotes, commas, Unicode, escapes and awkward doubles.
    payloads = [
        VIEW,
        {**VIEW, "product_name": 'Jäckchen "12\\" boot", wool', "product_price": 0.1 + 0.2},
        {**VIEW, "product_price": 1e-7, "ip": None, "timestamp": "bad"},
        {"event": "view"},
        "not json",
    ]
    decoded = with_decoded(wire_rows(spark, [("shop-view", 0, i, None, None, p) for i, p in enumerate(payloads)]),
                           "payload", VIEW_SCHEMA, keep=["kafka_offset"])
    encoded = decoded.select("kafka_offset", *[F.col(f.name) for f in VIEW_SCHEMA.fields],
                             F.encode(encode_json(VIEW_SCHEMA), "UTF-8").alias("again"))
    redecoded = with_decoded(encoded, "again", VIEW_SCHEMA, keep=["kafka_offset"])
    first = {r["kafka_offset"]: r for r in decoded.collect()}
    second = {r["kafka_offset"]: r for r in redecoded.collect()}
    assert first == second


def _expected(value, kind):
    """What a decoded field should hold for a JSON value, by the decoding rules."""
    if value is None:
        return None
    if kind == "text":
        if isinstance(value, bool):
            return "true" if value else "false"
        if isinstance(value, int):
            return str(value)
        return value
    if kind == "int":
        if isinstance(value, bool) or not isinstance(value, int):
            return None
        return value if -(2**31) <= value < 2**31 else None
    if kind == "double":
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            return None
        return float(value)
    return None


_values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.fixed_dictionaries({}, optional={"product_name": _values, "response_code": _values, "product_price": _values}),
                min_size=1, max_size=15))
def test_generated_payloads_follow_the_field_rules(spark, objects):
    got = _decode(spark, objects)
    for i, obj in enumerate(objects):
        row = got[i]
        name = obj.get("product_name")
        if not isinstance(name, float):  # fractional numbers in text fields are re-printed by the parser
            assert row["product_name"] == _expected(name, "text"), obj
        assert row["response_code"] == _expected(obj.get("response_code"), "int"), obj
        assert row["product_price"] == _expected(obj.get("product_price"), "double"), obj


@pytest.mark.parametrize(
    "text, whole",
    [
        ("{}", True),
        (' {"event":"view"} \n', True),
        ('{"event":"view"} junk}', False),
        ('{"event":"view"}{"event":"view"}', False),
        ('{"event":"view"},{"event":"view"}', False),
        ('[{"event":"view"}]', False),
        ("", False),
        ("null", False),
    ],
)
def test_only_one_whole_object_is_decoded(spark, text, whole):
    # Made up: payloads with something after the object.
    row = spark.createDataFrame([(text.encode(),)], "payload binary")
    decoded = with_decoded(row, "payload", VIEW_SCHEMA).first()
    assert (decoded["event"] == "view") == (whole and "view" in text)
    assert (row.select(payload_problem(F.col("payload"))).first()[0] is None) == whole
