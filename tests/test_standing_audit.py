"""An audit kept current step by step against a full audit of everything, on made-up bills."""

import datetime as dt

from conftest import TS, bill, building, upload, write_tables

from meterlens.plans import jobs


def _year_of_bills(upload_id, building_id, usage, months=range(1, 13)):
    return [bill(upload_id, building_id, m, f"2024-{m:02d}-01", f"2024-{m:02d}-28", "electricity", str(usage + 10 * m), "kwh", "100") for m in months]


def _settings(building_id, limit, day):
    return (building_id, dt.datetime(2025, 1, day), False, "10001", 0.001, 0.005, "nyc ll97", limit, 100.0)


def _figures(df):
    return {r.building_id: tuple(r[c] for c in ("annual_electricity_kwh", "electricity_gap_kwh", "annual_emissions_mtco2e", "diagnostic_count", "recommendation_count", "penalty_estimate_usd")) for r in df.collect()}


def test_rows_arriving_at_the_cut_off_are_later_ones(spark):
    folder = write_tables(spark, buildings=[building(1), building(2)], bill_uploads=[upload(1, 1), upload(2, 2, uploaded=TS - dt.timedelta(seconds=1))],
                          utility_bills=[*_year_of_bills(1, 1, 1000), *[(*b[:-1], TS - dt.timedelta(seconds=1)) for b in _year_of_bills(2, 2, 1000)]],
                          weather_monthly=[(1, 2024, m, 40.0 + 3 * m) for m in range(1, 13)])
    found = jobs.incremental_audit(spark, folder, since=TS.replace(tzinfo=dt.timezone.utc))
    assert {r.building_id: r.reaudited for r in found.collect()} == {1: True, 2: False}
