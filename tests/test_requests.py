"""Request parsing against a plain-Python reading of the same rules, and the response order."""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from flowrank.operators import requests as rq
from flowrank.sources.tables import MODEL_FEATURES

NUMBER = re.compile(rq.NUMERIC_TEXT)


def brute_vector(body, features):
    """(values, reason) of one body, read with the json module."""
    if body is None:
        return None, "malformed"
    try:
        obj = json.loads(body, object_pairs_hook=_no_repeats)
    except ValueError:
        return None, "malformed"
    if not isinstance(obj, dict):
        return None, "not_object"
    values = []
    for name in features:
        x = obj.get(name)
        if x is None or x is False or x == "":
            values.append(0.0)
        elif x is True:
            values.append(1.0)
        elif isinstance(x, (int, float)):
            values.append(float(x))
        elif isinstance(x, str) and NUMBER.match(x):
            values.append(float(x.strip()))
        else:
            return None, f"bad_value:{name}"
    return values, None


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _check(got_rows, bodies, features):
    got = {r["request_id"]: r for r in got_rows}
    assert len(got) == len(bodies)
    for rid, body in bodies.items():
        values, reason = brute_vector(body, features)
        row = got[rid]
        assert row["reject_reason"] == reason, (rid, body)
        assert row["valid"] == (reason is None)
        if reason is None:
            assert [row[f] for f in features] == values, (rid, body)
        else:
            assert all(row[f] is None for f in features)


def test_vectors_match_brute_force(spark, tables):
    path = os.path.join(tables, "score_requests.parquet")
    bodies = {r["request_id"]: r["body"] for r in pq.read_table(path, columns=["request_id", "body"]).to_pylist()}
    requests = spark.read.parquet(path).select("request_id", "body")
    _check(rq.request_vectors(requests, MODEL_FEATURES).collect(), bodies, MODEL_FEATURES)


def test_vectors_edge_bodies(spark):
    # Made-up request bodies covering every reading rule and reject reason.
    feats = ["A", "B"]
    bodies = {
        1: '{"A": 443, "a": 5, "B": "12.5"}',
        2: '{"A": true, "B": false}',
        3: '{"A": null, "B": ""}',
        4: '{}',
        5: '[1, 2]',
        6: '{"A": 1',
        7: '"text"',
        8: '{"A": [1], "B": 2}',
        9: '{"A": 1, "B": {"x": 1}}',
        10: '{"A": "n/a", "B": "x"}',
        11: '{"A": " 7 ", "B": "1e3"}',
        12: '{"A": "1d", "B": 1}',
        13: '{"A": 12345678901234567890123, "B": -0.5}',
        14: None,
        15: 'null',
        16: '{"A": 1, "A": 2}',
        17: '{"B": "-.5", "C": "ignored"}',
        18: '{"A": 1, "B": 2}',
        19: '{"A": 1, "B": 2}',
    }
    df = spark.createDataFrame(list(bodies.items()), "request_id long, body string")
    rows = rq.request_vectors(df, feats).collect()
    _check(rows, bodies, feats)
    by_id = {r["request_id"]: r for r in rows}
    assert by_id[16]["reject_reason"] == "malformed"
    assert by_id[12]["reject_reason"] == "bad_value:A"
    assert by_id[18]["A"] == by_id[19]["A"] and by_id[18]["valid"] and by_id[19]["valid"]
    valid = [r for r in rows if r["valid"]]
    assert all(r[f] is not None for r in valid for f in feats)


def test_quarantine_keeps_rejected_bodies(spark):
    # Made-up requests: one good, two rejected.
    df = spark.createDataFrame([(1, '{"A": 1}', "c1"), (2, '{"A": "x"}', "c2"), (3, "{", "c3")],
                               "request_id long, body string, client string")
    vectors = rq.request_vectors(df.select("request_id", "body"), ["A"])
    q = {r["request_id"]: r for r in rq.quarantine(df, vectors).collect()}
    assert set(q) == {2, 3}
    assert q[2]["body"] == '{"A": "x"}' and q[2]["reject_reason"] == "bad_value:A"
    assert q[3]["client"] == "c3" and q[3]["reject_reason"] == "malformed"


def test_global_order_is_a_dense_sort(spark):
    # Made-up served rows with priority ties that only the request_id breaks.
    rows = []
    for i in range(1, 2001):
        alert = i % 3 != 0
        rows.append((i, "ALERT" if alert else "NORMAL", float(i % 17) + 0.004 if alert else None))
    df = spark.createDataFrame(rows, "request_id long, verdict string, priority double").repartition(7)
    normal = (F.col("verdict") != "ALERT").cast("int")
    order = [normal.asc(), F.bround(F.col("priority"), 2).desc_nulls_last(), F.col("request_id").asc()]
    got = {r["request_id"]: r["rank"] for r in rq.global_order(df, order, "rank").collect()}

    def key(r):
        rid, verdict, pri = r
        return (verdict != "ALERT", -round(pri, 2) if pri is not None else 0.0, rid)
    want = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=key))}
    assert got == want
