"""Validation of requests, messages and labelled rows with reasons.

The request bodies and message values below are made up for the test,
including the deliberately broken ones.
"""

from __future__ import annotations

import json
import math

from cardwatch.operators.messages import totals
from cardwatch.operators.validation import validate_card_txns, validate_messages, validate_requests
from cardwatch.schema import CARD_TXN_SCHEMA, COMPONENTS, FEATURES, MESSAGE_SCHEMA, REQUEST_FIELDS


def _request(**over):
    body = {c: 0.25 for c in COMPONENTS}
    body.update(Amount=12.5, Time=100)
    body.update(over)
    return body


def _check_requests(spark, bodies):
    rows = [(i, None, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, body string")
    return {r["request_id"]: (r["valid"], list(r["errors"])) for r in validate_requests(df).collect()}


def test_requests(spark):
    good = json.dumps(_request())
    missing = _request()
    del missing["V3"]
    nested = json.dumps({"transaction": _request()})
    bodies = [
        good,
        "  \n" + json.dumps(_request(), indent=2) + "  ",
        json.dumps(dict(reversed(list(_request().items())))),
        json.dumps(_request(extra="x")),
        json.dumps(missing),
        json.dumps(_request(V5=None)),
        json.dumps(_request(V7="0.53")),
        good.replace('"Amount": 12.5', '"Amount": NaN'),
        good.replace('"Amount": 12.5', '"Amount": 1e999'),
        json.dumps({**{k: v for k, v in _request().items() if k != "V1"}, "v1": 0.1}),
        "",
        good[:40],
        "[" + good + "]",
        nested,
        good.replace('"V2": 0.25', '"V2": "０.5"'),
    ]
    got = _check_requests(spark, bodies)
    assert got[0] == (True, [])
    assert got[1] == (True, [])
    assert got[2] == (True, [])
    assert got[3] == (True, [])
    assert got[4] == (False, ["V3"])
    assert got[5] == (False, ["V5"])
    assert got[6] == (False, ["V7"])
    assert got[7] == (False, ["Amount"])
    assert got[8] == (False, ["Amount"])
    assert got[9] == (False, ["V1"])
    for i in (10, 11, 12):
        assert got[i] == (False, ["body"]), i
    assert got[13] == (False, REQUEST_FIELDS)
    assert got[14] == (False, ["V2"])


def _message(**over):
    value = {c: 0.1 for c in FEATURES}
    value.update(Class=0.0, transaction_id="txn_1", timestamp=1773000000.5)
    value.update(over)
    return value


def _messages_frame(spark, values):
    rows = [
        (b"txn_1", None if v is None else v.encode(), "transactions", 0, i, None, 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_messages_and_fraud_totals(spark):
    good = json.dumps(_message())
    values = [
        good,
        json.dumps(_message(Class=1)),
        json.dumps({k: v for k, v in _message().items() if k != "Class"}),
        json.dumps(_message(Class=None)),
        json.dumps(_message(V4="x")),
        json.dumps(_message(transaction_id=5)),
        good[:50],
        "",
        None,
        good.replace('"V9": 0.1', '"V9": Infinity'),
        json.dumps(_message(Class="1")),
        json.dumps(_message(Class=1.0, note="été " * 2000)),
    ]
    df = _messages_frame(spark, values)
    got = {r["offset"]: (r["valid"], list(r["errors"])) for r in validate_messages(df).collect()}
    assert got[0] == (True, [])
    assert got[1] == (True, [])
    assert got[2] == (True, [])
    assert got[3] == (True, [])
    assert got[4] == (False, ["V4"])
    assert got[5] == (False, ["transaction_id"])
    for i in (6, 7, 8):
        assert got[i] == (False, ["value"]), i
    assert got[9] == (False, ["V9"])
    assert got[10] == (False, ["Class"])
    assert got[11] == (True, [])
    t = totals(df).first()
    assert (t["total"], t["frauds"]) == (12, 2)


def test_labelled_rows(spark):
    base = [1.0] * 30
    rows = [
        (1, *base, 0),
        (2, *base[:-1], -3.0, 1),
        (3, None, *base[1:], 0),
        (4, *base[:5], float("nan"), *base[6:], 1),
        (5, *base[:-1], float("inf"), 0),
        (6, *base, None),
        (7, *base, 2),
    ]
    df = spark.createDataFrame(rows, CARD_TXN_SCHEMA)
    got = {r["row_id"]: (r["valid"], list(r["errors"])) for r in validate_card_txns(df).collect()}
    assert got[1] == (True, [])
    assert got[2] == (True, [])
    assert got[3] == (False, ["Time"])
    assert got[4] == (False, ["V5"])
    assert got[5] == (False, ["Amount"])
    assert got[6] == (False, ["Class"])
    assert got[7] == (False, ["Class"])


def test_only_one_complete_object_counts(spark):
    good = json.dumps(_message())
    broken = [
        good + " xyz", good + good, good + "," + good, f"[{good}]", good + '],"x":[1', good + ',"e":1', good.replace('"', "'"),
        good[:-1], "null", "5", good + "//", "",
    ]
    df = _messages_frame(spark, [good, " \n" + good + "\t", *broken])
    df = df.union(spark.createDataFrame([(b"k", good.encode().replace(b"txn_1", b"txn_\xff"), "t", 0, 99, None, 0)], MESSAGE_SCHEMA))
    got = {r["offset"]: (r["valid"], r["corrupt"], list(r["errors"])) for r in validate_messages(df).collect()}
    assert got[0] == got[1] == (True, False, [])
    assert {k: v for k, v in got.items() if k > 1} == {k: (False, True, ["value"]) for k in [*range(2, 2 + len(broken)), 99]}
    assert totals(_messages_frame(spark, ['{"Class": 1} xyz', '{"Class": 1}'])).first()["frauds"] == 1
    bodies = [json.dumps(_request()) + end for end in ("", " ", "{}", " xyz")]
    assert [v for v, _ in _check_requests(spark, bodies).values()] == [True, True, False, False]


def test_strings_are_no_numbers(spark):
    def value(field, text):
        return json.dumps(_message(**{field: 0.0})).replace(f'"{field}": 0.0', f'"{field}": {text}')

    cases = [("V1", '"NaN"'), ("V1", "NaN"), ("Class", '"NaN"'), ("Class", "NaN"), ("timestamp", '"Infinity"'), ("V2", '"-Infinity"')]
    rows = {r["offset"]: r for r in validate_messages(_messages_frame(spark, [value(*c) for c in cases])).collect()}
    assert [rows[k]["corrupt"] for k in range(6)] == [True, False, True, False, True, True]
    assert [list(rows[k]["errors"]) for k in range(6)] == [["V1"], ["V1"], ["Class"], [], [], ["V2"]]
    assert rows[0]["V1"] is None and math.isnan(rows[1]["V1"]) and rows[4]["timestamp"] is None
