"""Gaps in bills, audit outcomes, yearly trends, looked-up weather and recommendation details, by value."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import Counter

import pytest

from conftest import TS, bill, building, upload, write_tables
from meterlens.operators import coverage, trends
from meterlens.plans import jobs


def test_billing_gaps_match_a_count_of_every_day(spark):
    rng, first = random.Random(1), dt.date(2024, 1, 1)
    rows = []
    for b in (1, 2, 3):
        for utility in ("electricity", "gas", "water", None):
            for _ in range(rng.randint(1, 7)):
                start = first + dt.timedelta(days=rng.randint(0, 120))
                rows.append((b, utility, start, start + dt.timedelta(days=rng.randint(-3, 30))))
    rows += [(4, "gas", first, None), (4, "gas", None, first)]
    counts = {}
    for b, utility, start, end in rows:
        if utility in ("electricity", "gas") and start and end and end >= start:
            days = counts.setdefault((b, utility), Counter())
            days.update(start + dt.timedelta(days=i) for i in range((end - start).days + 1))
    expected = []
    for key, days in counts.items():
        day, run = min(days), None
        while day <= max(days):
            kind = {0: "gap", 1: None}.get(days[day], "overlap")
            if run and run[3] == kind:
                run[2], run[5] = day, max(run[5], days[day])
            else:
                run = [key, day, day, kind, 0, days[day]]
                expected.append(run)
            day += dt.timedelta(days=1)
    expected = {(*k, s, e, kind, (e - s).days + 1, most) for k, s, e, kind, _, most in expected if kind}
    got = coverage.billing_gaps(spark.createDataFrame(rows, "building_id long, utility_type string, billing_start date, billing_end date"))
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)


def test_fuel_mix_skips_no_year(spark):
    rows = [(1, "electricity", "2021-01", 100.0), (1, "gas", "2021-02", 3.412), (1, "electricity", "2022-01", 5.0),
            (1, "gas", "2024-01", 2.0), (2, "gas", "2024-01", -2.0)]
    got = {(r.building_id, r.year): r for r in trends.fuel_mix_trend(
        spark.createDataFrame(rows, "building_id long, utility_type string, billing_month string, usage double")).collect()}
    assert got[1, 2021].months == 2 and got[1, 2021].electricity_share == pytest.approx(0.5)
    assert got[1, 2022].electricity_share_change == pytest.approx(0.5) and got[1, 2022].gas_share_change == pytest.approx(-0.5)
    assert got[1, 2024].gas_share == 1 and got[1, 2024].gas_share_change is None
    assert got[2, 2024].gas_share is None


def test_savings_per_year(spark):
    rows = [(1, "electricity", "2023-01", 10.0, 12.5), (1, "electricity", "2023-02", 10.0, 10.0), (1, "gas", "2024-01", 4.0, 3.0)]
    got = trends.weather_normalized_savings(spark.createDataFrame(
        rows, "building_id long, utility_type string, billing_month string, usage double, predicted_usage double"))
    assert {tuple(r) for r in got.collect()} == {(1, 2023, 20.0, 22.5, 2.5, 0.0, 0.0, 0.0), (1, 2024, 0.0, 0.0, 0.0, 4.0, 3.0, -1.0)}


def test_backtest_trains_on_earlier_years_only(spark):
    schema = ("building_id long, utility_type string, upload_id long, source_row int, billing_month string, "
              "x1 double, x2 double, x3 double, x4 double, x5 double, w double, y double, usage double, floor_area_sqft double")
    row = lambda month, y: (1, "gas", 1, 2, month, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, y, y * 10, 10.0)
    inputs = spark.createDataFrame([row("2021-01", 1.0), row("2021-02", 3.0), row("2022-01", 4.0), row("2022-02", 2.0), row("2024-01", 0.0)], schema)
    got = {r.year: r for r in trends.backtest_baselines(inputs).collect()}
    assert sorted(got) == [2022, 2024]
    one = got[2022]  # the mean of 2021 is 2, so 20 is expected where 40 and 20 were used
    assert (one.utility_type, one.train_rows, one.scored_rows) == ("gas", 2, 2)
    assert one.bias == pytest.approx(-20 / 60) and one.cv_rmse == pytest.approx(math.sqrt(200) / 30)
    assert got[2024].train_rows == 4 and got[2024].bias is None and got[2024].cv_rmse is None


@pytest.fixture(scope="module")
def portfolio(spark):
    """Made-up buildings: sound, without area, with a rejected upload, without bills, and without weather."""
    days = [str(dt.date(2025, 1, 1) + dt.timedelta(days=i)) for i in range(59)]
    answer = json.dumps({"daily": {"time": days, "temperature_2m_mean": [40.0] * 31 + [70.0] * 28}})
    place = json.dumps({"results": [{"name": "Testville", "latitude": 1.5, "longitude": -2.5, "country_code": "", "admin1": "North"}]})
    bills = [bill(b, b, 2 + i, s, e, "electricity", "310", "kwh" if b != 3 else "gallons", "10")
             for b in (1, 2, 3, 5) for i, (s, e) in enumerate([("2025-01-01", "2025-01-31"), ("2025-02-01", "2025-02-28")])]
    return write_tables(
        spark, buildings=[building(1), building(2, area=-5.0), building(3), building(4), building(5)],
        bill_uploads=[upload(b, b) for b in (1, 2, 3, 5)], utility_bills=bills,
        audit_settings=[(b, TS, False, "12345" if b < 5 else "99999", None, None, "none", None, None) for b in range(1, 6)],
        geocode_responses=[("12345", TS, place), ("99999", TS, "{}")],
        point_weather_responses=[(1, 1.5, -2.5, "2025-01-01", "2025-02-28", TS, answer), (2, 1.5, -2.5, "2025-01-01", "2025-02-28", TS, answer),
                                 (3, 1.5, -2.5, "2025-01-10", "2025-02-28", TS + dt.timedelta(days=1), answer),
                                 (4, 1.5, -2.5, "2025-01-01", "2025-02-28", TS + dt.timedelta(days=1), "{}")])


def test_outcome_of_every_building(spark, portfolio):
    got = {r.building_id: r for r in jobs.audit_outcomes(spark, portfolio).collect()}
    assert {b: r.outcome for b, r in got.items()} == {1: "audited", 2: "invalid_area", 3: "rejected_bills", 4: "no_bills", 5: "audited"}
    assert (got[3].uploads, got[3].rejected_uploads, got[3].error_count, got[3].main_error_code) == (1, 1, 2, "unsupported_usage_unit")
    assert (got[4].uploads, got[4].error_count, got[4].main_error_code) == (0, 0, None)
    assert [b for b, r in sorted(got.items()) if r.note is None] == [1, 5]


def test_audit_on_looked_up_weather(spark, portfolio):
    months = {(r.building_id, r.billing_month): (r.avg_temp, r.hdd, r.cdd) for r in jobs.building_location_weather(spark, portfolio).collect()}
    assert months == {(b, m): v for b in (1, 2) for m, v in {"2025-01": (40.0, 25.0, 0.0), "2025-02": (70.0, 0.0, 5.0)}.items()}
    kpis = jobs.audit_lookup_weather(spark, portfolio).collect()
    assert [(r.building_id, r.resolved_location, r.annual_electricity_kwh) for r in kpis] == [(1, "Testville, North", 620.0)]
    ranked = jobs.rank_recommendations(spark, portfolio).count()
    details = jobs.recommendation_details(spark, portfolio).collect()
    assert len(details) == ranked and all(r.reason and r.payback_note for r in details)
