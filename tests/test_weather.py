"""Weather: degree days, stored daily answers to monthly means, and the response store refresh."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from conftest import bill, building, upload, write_tables
from meterlens.operators.weather import cdd, hdd, missing_requests, normalize_weather
from meterlens.plans import jobs
from meterlens.plans.audit import Audit
from meterlens.sources.responses import append_responses, monthly_temperature, unpack_daily_weather
from meterlens.sources.tables import ARCHIVE_RESPONSES, POINT_WEATHER_RESPONSES, WEATHER_MONTHLY

FETCHED = dt.datetime(2025, 4, 1)


def _archive(query, start, end, days, temps, fetched=FETCHED):
    body = {"latitude": 1.0, "longitude": 2.0, "timezone": "UTC",
            "daily": {"time": days, "temperature_2m_mean": temps}}
    return (query, start, end, fetched, json.dumps(body))


def test_degree_days(spark):
    df = spark.createDataFrame([(40.0,), (65.0,), (72.0,), (78.0,), (50.0,), (None,)], "t double")
    got = [(r["h"], r["c"]) for r in df.select(hdd(F.col("t")).alias("h"), cdd(F.col("t")).alias("c")).collect()]
    assert got == [(25.0, 0.0), (0.0, 0.0), (0.0, 7.0), (0.0, 13.0), (15.0, 0.0), (None, None)]


def test_normalize_weather_rejects_bad_locations(spark):
    weather = spark.createDataFrame(
        [(1, 2025, 1, 30.0), (1, 2025, 1, 31.0), (1, 2025, 2, None), (2, 2025, 13, 40.0), (2, 2025, 3, 50.0)],
        WEATHER_MONTHLY)
    rows, errors = normalize_weather(weather)
    assert sorted(r["billing_month"] for r in rows.collect()) == ["2025-01", "2025-01", "2025-02"]
    assert [r["location_id"] for r in errors.collect()] == [2]


def test_daily_answers_to_monthly_means(spark):
    responses = spark.createDataFrame([
        _archive("10001", "2025-01-01", "2025-02-28", ["2025-01-01", "2025-01-02", "2025-02-01", "2025-02-02"],
                 [30.0, 34.0, 40.0, 44.0]),
        _archive("10002", "2025-01-01", "2025-01-31", ["2025-01-01", "2025-01-02"], [30.0]),
        ("10003", "2025-01-01", "2025-01-31", FETCHED, json.dumps({"error": True, "reason": "made up"})),
    ], ARCHIVE_RESPONSES)
    days, errors = unpack_daily_weather(responses)
    means = {(r["year"], r["month"]): r["avg_temp"] for r in monthly_temperature(days).collect()}
    assert means == {(2025, 1): 32.0, (2025, 2): 42.0}
    assert sorted((r["location_query"], r["reason"]) for r in errors.collect()) == [
        ("10002", "unequal_arrays"), ("10003", "missing_daily")]


def test_refresh_then_append_answers_request(spark):
    lines = [bill(1, 10, 2, "2025-01-01", "2025-01-31", "electricity", "100", "kwh", "10")]
    folder = write_tables(spark, utility_bills=lines, bill_uploads=[upload(1, 10)],
                          buildings=[building(10, address="5 Elm St")])
    audit = Audit.of(spark, folder)
    missing = jobs.refresh_weather_store(spark, folder).collect()
    assert [(r["location_query"], r["start_date"], r["end_date"], r["building_count"]) for r in missing] == [
        ("5 Elm St", "2025-01-01", "2025-01-31", 1)]
    import hashlib
    key = hashlib.sha256("5 Elm St|2025-01-01|2025-01-31".encode()).hexdigest()[:20]
    assert missing[0]["request_key"] == key
    store = tempfile.mkdtemp(prefix="store-") + "/archive"
    fetched = spark.createDataFrame([_archive("5 Elm St", "2025-01-01", "2025-01-31",
                                              ["2025-01-01", "2025-01-02"], [20.0, 22.0])], ARCHIVE_RESPONSES)
    append_responses(fetched, store)
    append_responses(fetched, store)
    stored = spark.read.parquet(store)
    assert stored.count() == 1
    assert missing_requests(audit.weather_requests, stored).count() == 0
    months, without = jobs_archive(audit, stored)
    assert [(r["billing_month"], r["avg_temp"], r["hdd"]) for r in months.collect()] == [("2025-01", 21.0, 44.0)]
    assert without.count() == 0


def jobs_archive(audit, stored):
    from meterlens.operators.weather import archive_weather_months
    return archive_weather_months(audit.weather_requests, stored)


def test_provenance_sources(spark):
    lines = [bill(1, 10, 2, "2025-01-01", "2025-01-31", "electricity", "100", "kwh", "10")]
    folder = write_tables(spark, utility_bills=lines, bill_uploads=[upload(1, 10)],
                          buildings=[building(10), building(11)])
    rows = {r["building_id"]: r for r in jobs.weather_provenance(spark, folder).collect()}
    assert rows[10]["source"] == "missing" and rows[10]["location_query"] == "1 Test St"
    assert rows[11]["source"] == "unavailable" and rows[11]["location_query"] is None


def test_stored_answers_are_joined_without_broadcasting_their_days(spark):
    """Unpacked answers outgrow any driver, however small they are as stored text."""
    from meterlens.operators.weather import archive_weather_months, building_location_weather
    old = _archive("A", "2025-01-01", "2025-01-31", ["2025-01-01"], [10.0], dt.datetime(2025, 2, 1))
    new = _archive("A", "2024-12-01", "2025-02-28", ["2025-01-01", "2025-01-02"], [30.0, 32.0])
    requests = spark.createDataFrame([(1, "A", "2025-01-01", "2025-01-31", "k")], "building_id bigint, location_query string, start_date string, end_date string, request_key string")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    months, _ = archive_weather_months(requests, spark.createDataFrame([old, new, new], ARCHIVE_RESPONSES))
    assert "SortMergeJoin [location_query" in plan(months)
    assert [(r.building_id, r.billing_month, r.avg_temp) for r in months.collect()] == [(1, "2025-01", 31.0)]
    places = spark.createDataFrame([("A", True, 1.0, 2.0)], "location_query string, found boolean, latitude double, longitude double")
    points = spark.createDataFrame([(i, 1.0, 2.0, *r[1:]) for i, r in enumerate((old, new))], POINT_WEATHER_RESPONSES)
    months, _ = building_location_weather(requests, places, points)
    assert "SortMergeJoin [response_id" in plan(months)
    assert [(r.building_id, r.billing_month, r.avg_temp) for r in months.collect()] == [(1, "2025-01", 31.0)]
