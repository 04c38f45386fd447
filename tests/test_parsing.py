"""CSV export lines and prediction request bodies against plain-Python parsers."""

import json
import os
import re

import duckdb
from hypothesis import strategies as st

from fraudlens.plans import fraud, ingest
from fraudlens.schema import TRANSACTION_SCHEMA
from pyspark.sql import types as T

INT = re.compile(r"^[+-]?[0-9]+$")
DBL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _split(line):
    fields, cur, quotes = [], [], 0
    for ch in line:
        if ch == '"':
            quotes += 1
        if ch == "," and quotes % 2 == 0:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def _cell(text, dtype):
    if text is None or text == "":
        return None
    if isinstance(dtype, T.StringType):
        return text
    t = text.strip(" ")
    if isinstance(dtype, T.IntegerType):
        if INT.match(t) and -2**31 <= int(t) < 2**31:
            return int(t)
        return None
    return float(t) if DBL.match(t) else None


def _brute(lines):
    out = {}
    for source, no, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if no == 1 or text == "":
            continue
        fields = _split(text)
        row = [_cell(fields[i] if i < len(fields) else None, f.dataType)
               for i, f in enumerate(TRANSACTION_SCHEMA.fields)]
        out[(source, no)] = tuple(row)
    return out


def test_csv_lines_match_plain_parser(spark, odd_dir):
    path = os.path.join(odd_dir, "txn_csv_lines.parquet")
    lines = duckdb.sql(f"SELECT source_file, line_no, line FROM '{path}'").fetchall()
    want = _brute(lines)
    got = {(r["source_file"], r["line_no"]): tuple(r)[2:] for r in ingest.ingest_csv_export(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], (k, got[k], want[k])


NUM = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
DEFAULTS = {"transaction_time": "12:00:00", "transaction_date": "2026-01-01", "transaction_type": "Unknown",
            "account_type": "Unknown", "payment_method": "Unknown", "device_type": "Unknown", "location": "Unknown"}


def _parse_body(body):
    if body is None:
        return None, "invalid payload"
    try:
        obj = json.loads(body)
    except ValueError:
        return None, "invalid payload"
    if not isinstance(obj, dict):
        return None, "invalid payload"
    out = {}
    for k in ("amount", "balance_before", "balance_after"):
        if k not in obj:
            out[k] = 0.0
        elif obj[k] is None:
            out[k] = None
        elif isinstance(obj[k], bool):
            return None, "invalid number"
        elif isinstance(obj[k], (int, float)):
            out[k] = float(obj[k])
        elif isinstance(obj[k], str) and NUM.match(obj[k].strip(" ")):
            out[k] = float(obj[k].strip(" "))
        else:
            return None, "invalid number"
    for k, default in DEFAULTS.items():
        if k not in obj:
            out[k] = default
        elif obj[k] is None or isinstance(obj[k], str):
            out[k] = obj[k]
        else:
            out[k] = json.dumps(obj[k], separators=(",", ":"))
    return out, None


def test_requests_match_plain_parser(spark, odd_dir):
    path = os.path.join(odd_dir, "predict_requests.parquet")
    raw = duckdb.sql(f"SELECT request_id, received_at, model, body FROM '{path}'").fetchall()
    got = {(r["request_id"], r["received_at"].replace(tzinfo=None)): r
           for r in fraud.parse_predict_requests(spark, odd_dir).collect()}
    assert len(got) == len(raw)
    names = {"Logistic Regression", "Decision Tree", "Random Forest"}
    for rid, received, model, body in raw:
        row = got[(rid, received.replace(tzinfo=None))]
        want, err = _parse_body(body)
        assert row["error"] == err, (body, row["error"], err)
        assert row["model_requested"] == (model if model in names else None)
        if want is not None:
            for k, v in want.items():
                assert row[k] == v, (body, k, row[k], v)
        else:
            assert row["amount"] is None and row["location"] is None


def test_request_features_defaults(spark):
    # made-up request bodies for the test
    bodies = [('{"amount": 450, "balance_before": 50000, "balance_after": 49550, "transaction_time": "14:30:00"}',),
              ('{"amount": 295000, "balance_before": 295000, "balance_after": 0, "transaction_time": "02:10:00"}',),
              ('{"amount": "1,200.50"}',), ("[]",), ('{"transaction_time": "25:00:00"}',)]
    df = spark.createDataFrame([(i, None, None, b) for i, (b,) in enumerate(bodies)],
                               "request_id long, received_at timestamp, model string, body string")
    from fraudlens.operators.classification import numeric_features
    from fraudlens.sources.requests import parse_requests
    parsed = parse_requests(df)
    errors = [r["error"] for r in parsed.orderBy("request_id").collect()]
    assert errors == [None, None, "invalid number", "invalid payload", None]
    feats = {r["request_id"]: r for r in numeric_features(parsed.where("error IS NULL")).collect()}
    a = feats[0]
    assert (a["hour"], a["balance_change"], a["is_unusual_time"], a["zero_balance_after"]) == (14, 450.0, 0, 0)
    assert a["amount_to_balance_ratio"] == 450 / 50001
    b = feats[1]
    assert (b["hour"], b["is_unusual_time"], b["zero_balance_after"]) == (2, 1, 1)
    c = feats[4]
    assert (c["hour"], c["day_of_week"], c["day_of_month"], c["zero_balance_after"]) == (12, 3, 1, 1)


_FIELD = st.text(alphabet=st.sampled_from(list('ab ,"1.') + ["ಧ"]), max_size=6)


def _quote(field):
    if "," in field or '"' in field:
        return '"' + field.replace('"', '""') + '"'
    return field
