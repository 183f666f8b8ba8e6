"""What each job leaves in the output folder of its input tables, read back."""

import datetime as dt
import json

import pytest
from conftest import TS, bill, building, upload, write_tables

from meterlens.plans import jobs
from meterlens.plans.outputs import output_folder


@pytest.fixture(scope="module")
def tables(spark):
    """A made-up portfolio: a normal building, one with a rejected upload, one without area and one without location."""
    days = {"daily": {"time": ["2024-01-01"], "temperature_2m_mean": [30.0, 31.0]}}
    lines = [bill(1, 10, m + 1, f"2024-{m:02d}-01", f"2024-{m:02d}-28", "electricity", str(100 * m), "kwh", "10") for m in range(1, 13)]
    lines += [bill(2, 20, 2, "2024-01-01", "2024-01-31", "electricity", "n/a", "kwh", "10"), bill(2, 20, 3, "2024-02-01", "2024-02-28", "gas", "5", "therms", "10"),
              bill(3, 30, 2, "2024-01-01", "2024-01-31", "gas", "50", "therms", "10")]
    return write_tables(
        spark, utility_bills=lines, bill_uploads=[upload(1, 10), upload(2, 20), upload(3, 30)],
        buildings=[building(10), building(20), building(30, area=-5.0, address="Nowhere 3")],
        audit_settings=[(10, TS, True, None, None, None, "generic", 1.0, None), (30, TS, True, None, None, None, "odd mode", 1.0, None)],
        weather_monthly=[(1, 2024, m, 40.0 + m) for m in range(1, 13)] + [(7, 2024, 13, 50.0)],
        geocode_responses=[("1 Test St", TS, json.dumps({"results": [{"id": 1, "name": "Town", "latitude": 1.0, "longitude": 2.0}]})), ("Nowhere 3", TS, "{}")],
        archive_responses=[("1 Test St", "2024-01-01", "2024-12-31", TS, json.dumps(days))],
        point_weather_responses=[(1, 5.0, 5.0, "2024-01-01", "2024-12-31", TS, json.dumps({"daily": {"time": ["2024-01-02"], "temperature_2m_mean": [30.0]}}))])


OUTPUTS = [
    ("ingest_bills", "messages", "upload_id", [1, 1, 2, 2, 3, 3]),
    ("message_log", "messages", "upload_id", [1, 1, 2, 2, 3, 3]),
    ("reject_invalid", "quarantined_lines", "source_row", [2, 3]),
    ("attach_building", "rejected_buildings", "building_id", [30]),
    ("normalize_weather", "rejected_locations", "location_id", [7]),
    ("unpack_daily_weather", "unusable_weather_responses", "reason", ["unequal_arrays"]),
    ("resolve_locations", "location_misses", "location_query", ["Nowhere 3"]),
    ("archive_weather_months", "buildings_without_daily_weather", "building_id", [10, 30]),
    ("refresh_weather_store", "weather_requests_to_fetch", "location_query", ["1 Test St", "Nowhere 3"]),
    ("emissions", "emissions", "building_id", [10, 30]),
    ("evaluate_compliance", "compliance_errors", "building_id", [30]),
    ("evaluate_compliance", "compliance", "building_id", [10]),
    ("kpis", "kpis", "building_id", [10]),
    ("stitched_weather", "buildings_without_location", "building_id", [30]),
    ("stitched_weather", "days_without_weather", "to_date", [dt.date(2024, 12, 28)]),
    ("nearest_weather", "buildings_without_any_weather", "building_id", []),
]


@pytest.mark.parametrize("job, output, column, expected", OUTPUTS, ids=[f"{o[0]}-{o[1]}" for o in OUTPUTS])
def test_side_outputs(spark, tables, job, output, column, expected):
    getattr(jobs, job)(spark, tables)
    written = spark.read.parquet(f"{output_folder(spark, tables)}/{output}")
    assert sorted(r[0] for r in written.select(column).collect()) == expected


@pytest.mark.parametrize("job, output", [("run_diagnostics", "findings"), ("rank_recommendations", "recommendations")])
def test_own_tables(spark, tables, job, output):
    first = getattr(jobs, job)(spark, tables)
    again = getattr(jobs, job)(spark, tables)  # replaces the written table, not what the first call returned
    written = spark.read.parquet(f"{output_folder(spark, tables)}/{output}")
    assert 0 < written.count() == again.count() == first.count() and written.columns == first.columns


def test_exported_records_are_replaced(spark, tables):
    for _ in range(2):
        records = jobs.write_results(spark, tables)
    exported = spark.read.text(f"{output_folder(spark, tables)}/results/*")
    assert exported.count() == records.count() > 5
