"""Exact values of warnings, coverage and portfolio summaries on small made-up tables."""

import datetime as dt

import pytest

from meterlens.operators import baseline, buildings, portfolio, reporting, weather


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns or df.columns).collect()}


def test_building_checks_warn_at_the_limits(spark):
    facts = spark.createDataFrame(
        [(1, 0.5, 1799), (2, 1.0, 1800), (3, 900.0, 2101), (4, 900.0, 2100), (5, -3.0, 1990)],
        "building_id bigint, floor_area_sqft double, year_built int")
    now = dt.datetime(2025, 1, 1)
    settings = spark.createDataFrame(
        [(1, now, False, "1234", 0.1, 0.2, 5.0), (2, now, False, "12345-6789", 0.0, 0.0, 0.0),
         (3, now, True, "none", -0.5, 0.25, None), (4, now, False, None, 0.1, 0.2, -1.0)],
        "building_id bigint, updated_at timestamp, use_building_address boolean, zip_code string, "
        "electricity_mtco2e_per_kwh double, gas_mtco2e_per_therm double, emissions_limit_mtco2e double")
    found = buildings.building_checks(facts, settings)
    assert rows(found, "building_id", "check_name", "checked_value") == {
        (1, "zip_code_format", "1234"), (1, "floor_area_range", "0.5"), (1, "year_built_range", "1799"),
        (3, "year_built_range", "2101"), (3, "emission_factor_range", "-0.5, 0.25"),
        (4, "emissions_limit_range", "-1.0"), (5, "floor_area_range", "-3.0")}
    assert rows(found, "level") == {("warning",)}


def test_weather_coverage_counts_missing_and_repeated_months(spark):
    fragments = spark.createDataFrame(
        [(1, 7, 1, "2024-01"), (1, 7, 2, "2024-02"), (1, 7, 3, "2024-03"), (1, 7, 4, "2024-03"), (1, 7, 5, "2024-04"), (2, 8, 1, "2024-01")],
        "building_id bigint, upload_id bigint, source_row int, billing_month string")
    places = spark.createDataFrame([(1, 10), (2, None)], "building_id bigint, location_id bigint")
    months = spark.createDataFrame(
        [(10, "2024-01", 30.0), (10, "2024-02", 31.0), (10, "2024-02", 32.0), (10, "2024-04", None)],
        "location_id bigint, billing_month string, avg_temp double")
    found = weather.weather_coverage(fragments, places, months)
    assert rows(found, "building_id", "fragments", "without_weather", "multiplied", "missing_months") == {(1, 5, 3, 1, 2), (2, 1, 1, 0, 1)}


def test_intensity_percentiles_per_type(spark):
    emitted = spark.createDataFrame([(i, i * 1000.0, 0.0) for i in range(1, 12)] + [(20, 0.0, 10.0), (21, 5.0, 5.0)],
                                    "building_id bigint, electricity_kwh double, gas_therms double")
    facts = spark.createDataFrame([(i, "Office", 1000.0) for i in range(1, 12)] + [(20, "School", 500.0), (21, "School", 0.0)],
                                  "building_id bigint, building_type string, floor_area_sqft double")
    found = {r.building_type: r for r in portfolio.intensity_percentiles(emitted, facts).collect()}
    assert found["School"].building_count == 1 and found["School"].p50 == pytest.approx(10 * 100 / 500)
    office = found["Office"]
    assert office.building_count == 11
    assert [office.p10, office.p25, office.p50, office.p75, office.p90] == pytest.approx([n * 3.412 for n in (2, 3, 6, 9, 10)], rel=1e-3)


def test_findings_and_actions_across_buildings(spark):
    findings = spark.createDataFrame([(1, "a", "high"), (2, "a", "low"), (2, "b", "medium")], "building_id bigint, code string, severity string")
    audited = spark.createDataFrame([(b,) for b in (1, 1, 2, 3, 4)], "building_id bigint")
    assert rows(portfolio.findings_summary(findings, audited), "code", "buildings", "high", "medium", "low", "share") == {
        ("a", 2, 1, 0, 1, 0.5), ("b", 1, 0, 1, 0, 0.25)}
    ranked = spark.createDataFrame([(1, "x", 1, 4.0), (2, "x", 2, 2.0), (2, "y", 1, 5.0)],
                                   "building_id bigint, recommendation_code string, rank int, ranking_score double")
    catalog = spark.createDataFrame([("x", 100.0, 300.0), ("x", 100.0, 300.0), ("z", 1.0, 2.0)], "recommendation_code string, usd_low double, usd_high double")
    assert rows(portfolio.action_rollup(ranked, catalog), "recommendation_code", "buildings", "top_rank_count", "mean_score", "usd_low", "usd_high") == {
        ("x", 2, 1, 3.0, 200.0, 600.0), ("y", 1, 1, 5.0, None, None)}


def test_errors_and_quality_notes(spark):
    messages = spark.createDataFrame(
        [(1, 5, "error", "bad", "usage"), (1, 5, "error", "bad", "usage"), (2, 5, "error", "bad", "usage"), (3, 6, "error", "bad", "cost"),
         (3, 6, "info", "source", None), (4, 7, "info", "source", None)],
        "upload_id bigint, building_id bigint, level string, code string, column_name string")
    assert rows(portfolio.upload_error_summary(messages), "code", "column_name", "messages", "uploads", "buildings") == {
        ("bad", "usage", 3, 2, 1), ("bad", "cost", 1, 1, 1)}
    assert rows(reporting.report_quality(messages), "building_id", "issue_count", "outcome") == {
        (5, 3, "issues"), (6, 1, "issues"), (7, 0, "info_only")}


def test_monthly_load_adds_each_fuel_in_its_unit(spark):
    fragments = spark.createDataFrame(
        [(1, "2024-01", "electricity", "kwh", 0.1), (1, "2024-01", "electricity", "kwh", 0.2), (2, "2024-01", "gas", "therms", 7.0), (2, "2024-02", "gas", "therms", 1.5)],
        "building_id bigint, billing_month string, utility_type string, usage_unit string, usage double")
    assert rows(portfolio.monthly_load(fragments), "billing_month", "electricity_kwh", "gas_therms", "buildings") == {
        ("2024-01", 0.3, 7.0, 2), ("2024-02", 0.0, 1.5, 1)}


def test_model_details_cover_both_fuels(spark):
    seen = spark.createDataFrame([(1,), (1,), (2,)], "building_id bigint")
    chosen = spark.createDataFrame([(1, "gas", "regression", "full", 0.9)],
                                   "building_id bigint, utility_type string, model_type string, training_mode string, confidence double")
    assert rows(baseline.model_details(seen, chosen), "building_id", "utility_type", "model_type", "confidence") == {
        (1, "gas", "regression", 0.9), (1, "electricity", None, None), (2, "gas", None, None), (2, "electricity", None, None)}
