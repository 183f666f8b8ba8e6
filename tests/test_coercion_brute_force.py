"""Bill text typing on the odd tables against a plain Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

from meterlens.plans import jobs

DATE_LAYOUTS = [
    (re.compile(r"\d{4}-\d{2}-\d{2}"), "%Y-%m-%d"),
    (re.compile(r"\d{2}/\d{2}/\d{4}"), "%m/%d/%Y"),
    (re.compile(r"\d{4}/\d{2}/\d{2}"), "%Y/%m/%d"),
    (re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"), "%Y-%m-%d %H:%M:%S"),
]
NUMBER = re.compile(r"[+-]?\d+(\.\d*)?([eE][+-]?\d+)?")
SPACE = " \t\n\r\f\v"


def _date(text):
    if text is None:
        return None
    text = text.strip(SPACE)
    for pattern, layout in DATE_LAYOUTS:
        if pattern.fullmatch(text):
            try:
                return dt.datetime.strptime(text, layout).date()
            except ValueError:
                return None
    return None


def _number(text):
    if text is None:
        return None
    text = text.strip(SPACE)
    if not NUMBER.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def _label(text):
    return None if text is None else text.strip(SPACE).lower()


def test_typing_matches_plain_python(spark, data_root):
    tables = os.path.join(data_root, "odd")
    raw = {(r["upload_id"], r["source_row"]): r for r in jobs.read_bills(spark, tables).collect()
           if r["header_ok"]}
    typed = {(r["upload_id"], r["source_row"]): r for r in jobs.coerce_bills(spark, tables).collect()}
    assert set(raw) == set(typed)
    mismatches = []
    for key, r in raw.items():
        t = typed[key]
        expected = (_date(r["billing_start"]), _date(r["billing_end"]), _label(r["utility_type"]),
                    _number(r["usage"]), _label(r["usage_unit"]), _number(r["cost"]))
        got = (t["billing_start"], t["billing_end"], t["utility_type"], t["usage"], t["usage_unit"], t["cost"])
        if expected != got:
            mismatches.append((key, expected, got))
    assert mismatches == []


UNITS = {"electricity": {"wh", "kwh", "mwh"},
         "gas": {"therm", "therms", "btu", "kbtu", "mmbtu", "ccf", "mcf"}}
REQUIRED = ["billing_start", "billing_end", "utility_type", "usage", "usage_unit", "cost"]


def _line_errors(t):
    out = []
    for c in ["billing_start", "billing_end", "usage", "cost"]:
        if t[c] is None:
            out.append(("invalid_value", c))
    if t["billing_start"] is not None and t["billing_end"] is not None and t["billing_end"] < t["billing_start"]:
        out.append(("invalid_billing_period", "billing_end"))
    if t["utility_type"] not in UNITS:
        out.append(("unsupported_utility_type", "utility_type"))
    elif t["usage_unit"] not in UNITS[t["utility_type"]]:
        out.append(("unsupported_usage_unit", "usage_unit"))
    return out


def test_message_log_matches_plain_python(spark, data_root):
    tables = os.path.join(data_root, "odd")
    uploads = {r["upload_id"]: r for r in jobs.reject_invalid(spark, tables).collect()}
    headers = {r["upload_id"]: [n.strip(SPACE) for n in r["header"].split(",")]
               for r in spark.read.parquet(f"{tables}/bill_uploads.parquet").collect()}
    typed = {}
    for r in jobs.coerce_bills(spark, tables).collect():
        typed.setdefault(r["upload_id"], []).append(r)
    log = {}
    for r in jobs.message_log(spark, tables).collect():
        log.setdefault(r["upload_id"], []).append(r)
    for upload_id, decision in uploads.items():
        missing = sorted(c for c in REQUIRED if c not in headers[upload_id])
        if missing:
            errors = [("missing_required_column", c, None) for c in missing]
        else:
            errors = [(code, column, t["source_row"])
                      for t in sorted(typed.get(upload_id, []), key=lambda t: t["source_row"])
                      for code, column in _line_errors(t)]
        expected = [("data_source", None, None)] + errors
        if not errors:
            expected.append(("weather_source", None, None))
        got = [(m["code"], m["column_name"], m["row"]) for m in sorted(log[upload_id], key=lambda m: m["seq"])]
        assert got == expected, upload_id
        assert decision["accepted"] == (not errors) and decision["error_count"] == len(errors)
