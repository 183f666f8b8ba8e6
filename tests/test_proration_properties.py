"""Month splitting and proration against a plain Python computation on random bills."""

from __future__ import annotations

import calendar
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterlens.operators import bills as bill_ops

LINE_SCHEMA = ("upload_id long, building_id long, source_row int, billing_start date, billing_end date, "
               "utility_type string, usage double, usage_unit string, cost double")

bill_strategy = st.tuples(
    st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2026, 12, 31)),
    st.integers(min_value=0, max_value=800),
    st.floats(min_value=-1e6, max_value=1e7, allow_nan=False, allow_infinity=False),
    st.sampled_from([("electricity", "wh", 0.001), ("electricity", "mwh", 1000.0), ("gas", "ccf", 1.037),
                     ("gas", "therms", 1.0)]),
)


def _expected(start, end, usage, factor):
    total = (end - start).days + 1
    out = []
    year, month = start.year, start.month
    while (year, month) <= (end.year, end.month):
        first = dt.date(year, month, 1)
        last = dt.date(year, month, calendar.monthrange(year, month)[1])
        lo, hi = max(start, first), min(end, last)
        days = (hi - lo).days + 1
        out.append((f"{year:04d}-{month:02d}", lo, hi, days, usage * factor * days / total))
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return out


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bill_strategy, min_size=1, max_size=40))
def test_fragments_match_python(spark, bills):
    rows = [(1, 1, i + 2, start, start + dt.timedelta(days=length), utility, usage, unit, 10.0)
            for i, (start, length, usage, (utility, unit, _)) in enumerate(bills)]
    got = bill_ops.fragments(spark.createDataFrame(rows, LINE_SCHEMA)).collect()
    by_row = {}
    for r in got:
        by_row.setdefault(r["source_row"], []).append(r)
    for i, (start, length, usage, (_, _, factor)) in enumerate(bills):
        end = start + dt.timedelta(days=length)
        expected = _expected(start, end, usage, factor)
        pieces = sorted(by_row[i + 2], key=lambda r: r["billing_month"])
        assert [(p["billing_month"], p["billing_start"], p["billing_end"], p["days"]) for p in pieces] == [
            e[:4] for e in expected]
        for p, e in zip(pieces, expected):
            assert abs(p["usage"] - e[4]) <= 5e-7 + 1e-12 * abs(e[4])
        assert abs(sum(p["usage"] for p in pieces) - usage * factor) <= 5e-7 * len(pieces) + 1e-9 * abs(usage * factor)
