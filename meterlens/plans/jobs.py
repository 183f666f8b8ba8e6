"""Named audit jobs: each takes a session and a folder of input tables and returns a DataFrame.

The folder holds one Parquet file per input table (``buildings.parquet``,
``audit_settings.parquet``, ``bill_uploads.parquet``, ``utility_bills.parquet``,
``weather_monthly.parquet``, ``geocode_responses.parquet`` and
``archive_responses.parquet``).  Jobs return lazily planned DataFrames with
flat, documented columns.  What a job has to leave behind besides (messages, rejected
rows, its own table) is written to the output folder of its input tables
(:func:`meterlens.plans.outputs.output_folder`), where a rerun replaces it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import address_match, balance_points, baseline, bills, budget, buildings, carbon, change_points, coverage, diagnostics
from meterlens.operators import duplicate_bills, load_shapes, portfolio, recommendations
from meterlens.operators import reporting, trends, weather, weather_search
from meterlens.plans import outputs
from meterlens.plans.audit import Audit
from meterlens.plans.standing_audit import StandingAudit
from meterlens.session import fresh_path
from meterlens.sources.responses import location_misses
from meterlens.sources.responses import monthly_temperature as _monthly_temperature
from meterlens.sources.tables import Tables

ERROR_COLUMNS = bills.ERROR_COLUMNS


def _audit(spark: SparkSession, tables_dir: str) -> Audit:
    return Audit.of(spark, tables_dir, materialize=True)


# Bills ----------------------------------------------------------------------

def current_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bill lines: corrections replace the uploads they name; repeated deliveries count once."""
    return _audit(spark, tables_dir).current_bills


def read_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines with their upload's file facts; columns absent from the header are null."""
    return _audit(spark, tables_dir).read_bills.drop("received_at")


def missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One error per required bill column absent from a current upload's header."""
    return bills.missing_columns(_audit(spark, tables_dir).tables.bill_uploads)


def coerce_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bill lines: parsed dates and numbers, cleaned utility and unit labels."""
    return _audit(spark, tables_dir).ingestion.typed


def invalid_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One error per bill field that is missing or failed to parse."""
    return bills.error_view(_audit(spark, tables_dir).ingestion.errors, "invalid_value")


def invalid_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill lines whose end date precedes their start date."""
    return bills.error_view(_audit(spark, tables_dir).ingestion.errors, "invalid_billing_period")


def unsupported_utilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill lines whose utility is neither electricity nor gas."""
    return bills.error_view(_audit(spark, tables_dir).ingestion.errors, "unsupported_utility_type")


def unsupported_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill lines whose unit is not accepted for their utility."""
    return bills.error_view(_audit(spark, tables_dir).ingestion.errors, "unsupported_usage_unit")


def reject_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current upload: line and error counts, and whether it is accepted; writes the lines of rejected ones."""
    a = _audit(spark, tables_dir)
    outputs.publish(a, quarantined_lines=outputs.quarantined_lines(a))
    return a.ingestion.decisions


def normalize_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill usage converted to kWh or therms."""
    return bills.normalize_units(_audit(spark, tables_dir).ingestion.typed)


def split_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid bill period split into the calendar months it touches."""
    return bills.split_periods(_audit(spark, tables_dir).ingestion.typed)


def prorate_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage and cost of accepted bills shared across month pieces by day count."""
    return bills.prorate_monthly(_audit(spark, tables_dir).ingestion)


def ingest_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fragments of every accepted current upload; writes the messages, too."""
    a = _audit(spark, tables_dir)
    outputs.publish(a, messages=a.messages)
    return a.fragments.select(*bills.fragment_columns())


def message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered validation log per current upload, also written."""
    a = _audit(spark, tables_dir)
    return outputs.published(a, "messages", a.messages)


def billing_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each building's billing window over accepted bills."""
    return _audit(spark, tables_dir).billing_span


def consolidate_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fragments regrouped into one row per building, fuel and calendar month."""
    return portfolio.consolidate_months(_audit(spark, tables_dir).fragments)


def portfolio_monthly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Electricity and gas of all accepted bills per calendar month, with buildings billed."""
    return portfolio.monthly_load(_audit(spark, tables_dir).fragments)


def upload_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation errors by code and column, with affected uploads and buildings."""
    return portfolio.upload_error_summary(_audit(spark, tables_dir).messages)


def billing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that a building's received bills leave out or cover more than once, per fuel."""
    return coverage.billing_gaps(_audit(spark, tables_dir).ingestion.typed)


def duplicate_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted bill lines that repeat an earlier one and so count twice in usage, cost and emissions."""
    a = _audit(spark, tables_dir)
    lines = a.ingestion.accepted_lines.withColumn("usage", bills.normalized_usage(F.col("utility_type"), F.col("usage"), F.col("usage_unit")))
    return duplicate_bills.duplicate_bills(lines)


def fuel_mix_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly shares of electricity and gas in each building's energy, and their change."""
    return trends.fuel_mix_trend(_audit(spark, tables_dir).fragments)


def audit_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each building can be audited; also writes the messages of those that can't."""
    a = _audit(spark, tables_dir)
    outcomes = coverage.audit_outcomes(a.building_defaults, a.fragments, a.ingestion.decisions, a.ingestion.errors)
    return outputs.write_unaudited_messages(a, outcomes)


# Buildings, settings and weather -------------------------------------------

def current_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest audit settings per building, normalised, with defaults filled."""
    return _audit(spark, tables_dir).current_settings


def building_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Building facts with the audit's defaults filled in."""
    return _audit(spark, tables_dir).building_defaults.drop("location_id")


def building_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings for implausible building facts and settings."""
    a = _audit(spark, tables_dir)
    return buildings.building_checks(a.building_defaults, a.current_settings)


def location_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text each building's weather is looked up by."""
    return _audit(spark, tables_dir).location_queries


def match_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most similar known address for each address without a geocoder hit."""
    a = _audit(spark, tables_dir)
    return address_match.match_addresses(a.location_queries, a.locations)


def read_monthly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplied monthly weather seen by each building through its location."""
    a = _audit(spark, tables_dir)
    return weather.read_monthly_weather(a.tables.buildings, a.tables.weather_monthly)


def normalize_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated supplied weather with month key and degree days; writes the rejected locations."""
    rows, rejected = (a := _audit(spark, tables_dir)).normalized_weather
    outputs.publish(a, rejected_locations=rejected)
    return rows


def degree_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heating and cooling degrees per supplied monthly temperature."""
    return weather.degree_days(_audit(spark, tables_dir).tables.weather_monthly)


def resolve_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First geocoder hit per query with a display label; misses are marked, and written as messages."""
    a = _audit(spark, tables_dir)
    outputs.publish(a, location_misses=location_misses(a.locations))
    return a.locations


def unpack_daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day of each stored daily-weather answer; writes the unusable answers."""
    days, unusable = (a := _audit(spark, tables_dir)).daily_weather
    outputs.publish(a, unusable_weather_responses=unusable)
    return days


def monthly_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean temperature for each stored daily-weather window."""
    return _monthly_temperature(_audit(spark, tables_dir).daily_weather[0])


def refresh_weather_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily-weather requests the response store cannot answer yet, written for the fetcher."""
    a = _audit(spark, tables_dir)
    missing = weather.missing_requests(a.weather_requests, a.tables.archive_responses)
    return outputs.published(a, "weather_requests_to_fetch", missing.select("request_key", "location_query", "start_date", "end_date", "building_count"))


def archive_weather_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly temperature and degree days per building from stored daily answers; writes the buildings without."""
    months, without = (a := _audit(spark, tables_dir)).archive_months
    outputs.publish(a, buildings_without_daily_weather=without)
    return months


def building_location_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly weather per building for the coordinates its address or ZIP resolved to."""
    return outputs.write_location_weather(_audit(spark, tables_dir))


def stitched_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly weather pieced together from all stored answers for each building's coordinates.

    Writes the days that no answer covers, and the buildings without a geocoder hit.
    """
    a = _audit(spark, tables_dir)
    located, missed = weather_search.located_spans(a.billing_span, a.location_queries, a.locations)
    months, uncovered = weather_search.stitched_weather(located, a.tables.point_weather_responses)
    outputs.publish(a, buildings_without_location=missed, days_without_weather=uncovered)
    return months


def nearest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly weather from the nearest stored answer for buildings without one of their own.

    Writes the buildings that no answer can serve.
    """
    a = _audit(spark, tables_dir)
    located, _ = weather_search.located_spans(a.billing_span, a.location_queries, a.locations)
    months, without = weather_search.nearest_weather(located, a.tables.point_weather_responses)
    outputs.publish(a, buildings_without_any_weather=without)
    return months


def weather_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each building's weather came from and which place its query resolved to."""
    a = _audit(spark, tables_dir)
    return weather.weather_provenance(a.tables.buildings, a.billing_span, a.location_queries,
                                      a.archive_months[0], a.locations)


def attach_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fragments with supplied weather of their building's location and month."""
    return _audit(spark, tables_dir).attached_weather.select(
        "building_id", "upload_id", "source_row", "billing_month", "utility_type", "usage", "cost",
        "avg_temp", "hdd", "cdd")


def weather_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per building: fragments without weather and fragments multiplied by repeated months."""
    a = _audit(spark, tables_dir)
    return weather.weather_coverage(a.fragments, a.tables.buildings, a.normalized_weather[0])


# Features and baselines ------------------------------------------------------

def attach_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather-joined fragments with building facts; buildings without a positive area are rejected and written."""
    rows, rejected = (a := _audit(spark, tables_dir)).building_rows
    outputs.publish(a, rejected_buildings=rejected)
    return rows.select(
        "building_id", "upload_id", "source_row", "billing_month", "utility_type", "usage", "avg_temp",
        "hdd", "cdd", "building_name", "building_type", "floor_area_sqft", "year_built")


def season_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar features of each feature row."""
    return _audit(spark, tables_dir).features.select(
        "building_id", "upload_id", "source_row", "billing_month", "month_index", "is_winter", "is_spring",
        "is_summer", "is_fall", "heating_season", "cooling_season")


def usage_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage per square foot of each feature row, per fuel."""
    return _audit(spark, tables_dir).features.select(
        "building_id", "upload_id", "source_row", "billing_month", "utility_type", "electric_kwh_per_sqft",
        "gas_therms_per_sqft")


def model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows of the expected-usage model per building and fuel."""
    return _audit(spark, tables_dir).model_inputs.select(
        "building_id", "utility_type", "upload_id", "source_row", "billing_month",
        "x1", "x2", "x3", "x4", "x5", "w", "y")


def select_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regression or heuristic per building and fuel, with a confidence score."""
    return _audit(spark, tables_dir).selection


def fit_heuristic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weather driver and mean intensity of every heuristic group."""
    return baseline.fit_heuristic(_audit(spark, tables_dir).model_stats)


def predict_heuristic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heuristic intensity of every row of a heuristic group, unfloored."""
    a = _audit(spark, tables_dir)
    scored = baseline.score(a.model_inputs, a.models)
    return scored.where(F.col("model_type") == baseline.HEURISTIC).select(
        "building_id", "utility_type", "upload_id", "source_row", "billing_month",
        F.col("model_intensity").alias("predicted_intensity"))


def impute_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training medians of the five regressors of every regression group."""
    return baseline.impute_medians(_audit(spark, tables_dir).model_stats)


def fit_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fitted intensity on every training row of a regression group."""
    a = _audit(spark, tables_dir)
    return a.scored.where(F.col("model_type") == baseline.REGRESSION).select(
        "building_id", "utility_type", "upload_id", "source_row", "billing_month",
        F.col("model_intensity").alias("fitted_intensity"))


def predict_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected intensity (floored at 0) and expected usage per model-input row."""
    return _audit(spark, tables_dir).scored.select(
        "building_id", "utility_type", "upload_id", "source_row", "billing_month",
        "predicted_intensity", "predicted_usage")


def expected_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against expected usage for every feature row."""
    return _audit(spark, tables_dir).expected


def model_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both fuels' baseline descriptions per building."""
    a = _audit(spark, tables_dir)
    return baseline.model_details(a.features, a.selection)


def score_later_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baselines fitted on months up to 2023 and stored, then used to score 2024 months."""
    return outputs.stored_models_scoring(_audit(spark, tables_dir), train_until="2023-12", score_from="2024-01")


def weather_normalized_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each building's usage stayed below what weather and season led to expect, per year."""
    return trends.weather_normalized_savings(_audit(spark, tables_dir).expected)


def usage_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month in which each building's usage moved to a lasting new level against what was expected."""
    return change_points.usage_change_points(_audit(spark, tables_dir).expected)


def balance_point_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outdoor temperature from which each building needs cooling or heating, with its baseload and response."""
    a = _audit(spark, tables_dir)
    return balance_points.balance_point_models(portfolio.consolidate_months(a.fragments), a.tables.buildings, a.normalized_weather[0])


def cost_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each building's energy cost changed from one year to the next: price, weather or its own usage."""
    a = _audit(spark, tables_dir)
    return trends.cost_change_drivers(portfolio.consolidate_months(a.fragments), a.expected)


def load_shape_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each building's electricity intensity against the ten buildings with the most similar yearly profile."""
    a = _audit(spark, tables_dir)
    return load_shapes.load_shape_peers(load_shapes.load_profiles(portfolio.consolidate_months(a.fragments), a.building_defaults))


def backtest_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each building's models predict years they have not seen."""
    a = _audit(spark, tables_dir)
    return trends.backtest_baselines(a.model_inputs, a.settings.baseline)


# Diagnostics -------------------------------------------------------------------

def usage_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual-to-expected ratio and gap per row with summer and winter flags."""
    return _audit(spark, tables_dir).ratios.drop("usage", "predicted_usage")


def _rule(spark: SparkSession, tables_dir: str, order: int) -> DataFrame:
    a = _audit(spark, tables_dir)
    return diagnostics.rule_table(a.building_stats, order, a.settings.diagnostics)


def high_electricity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings whose electricity runs consistently above expected."""
    return _rule(spark, tables_dir, 1)


def summer_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings whose summer electricity rises above expected relative to other months."""
    return _rule(spark, tables_dir, 2)


def elevated_baseload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings whose non-summer electricity stays well above expected."""
    return _rule(spark, tables_dir, 3)


def high_gas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings whose gas runs consistently above expected."""
    return _rule(spark, tables_dir, 4)


def winter_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings whose winter gas rises above expected relative to other months."""
    return _rule(spark, tables_dir, 5)


def worsening_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings whose actual-to-expected ratio drifts upward over time."""
    return _rule(spark, tables_dir, 6)


def data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings with missing predictions, short histories, or weak or fallback models."""
    return _rule(spark, tables_dir, 7)


def grade_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity and confidence of every fired rule."""
    return _audit(spark, tables_dir).findings.select(
        "building_id", "code", "impact", "support", "severity", "confidence")


def run_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All findings per building in fixed rule order, with ordered evidence, also written."""
    a = _audit(spark, tables_dir)
    return outputs.published(a, "findings", a.findings.select(*diagnostics.FINDING_COLUMNS))


def portfolio_findings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many buildings each finding hits, by severity."""
    a = _audit(spark, tables_dir)
    return portfolio.findings_summary(a.findings, a.expected)


# Recommendations ---------------------------------------------------------------

def match_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each finding expanded into its catalog templates."""
    return _audit(spark, tables_dir).matched.select(
        "building_id", "source_diagnostic_code", "recommendation_code", "category", "difficulty",
        "base_score", "severity", "confidence")


def score_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking score of each matched recommendation."""
    return recommendations.score_recommendations(_audit(spark, tables_dir).matched).select(
        "building_id", "recommendation_code", "source_diagnostic_code", "ranking_score")


def rank_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations ranked per building with deterministic tie-breaks, also written."""
    a = _audit(spark, tables_dir)
    return outputs.published(a, "recommendations", a.ranked.select(
        "building_id", "rank", "recommendation_code", "title", "source_diagnostic_code", "ranking_score"))


def audit_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explanation lines of every ranked recommendation."""
    return recommendations.audit_trace(_audit(spark, tables_dir).ranked).select(
        "building_id", "recommendation_code", "line_no", "line")


def recommendation_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each ranked recommendation involves."""
    a = _audit(spark, tables_dir)
    return recommendations.recommendation_details(a.ranked, a.catalog)


def budgeted_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommended actions that save most money with one unit of effort per building in the portfolio."""
    a = _audit(spark, tables_dir)
    details = recommendations.recommendation_details(a.ranked, a.catalog)
    actions = outputs.write_table(details.join(a.ranked.select("building_id", "rank", "ranking_score"), ["building_id", "rank"]), fresh_path(spark, "actions"))
    return budget.budgeted_actions(actions)


def portfolio_action_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings per action, rank spread and savings ranges across the portfolio."""
    a = _audit(spark, tables_dir)
    return portfolio.action_rollup(a.ranked, a.catalog)


# Carbon and compliance ---------------------------------------------------------

def emissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy and emissions per building over its whole billing history, also written."""
    a = _audit(spark, tables_dir)
    return outputs.published(a, "emissions", a.emissions)


def emissions_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy, emissions and compliance per building and calendar year."""
    a = _audit(spark, tables_dir)
    return carbon.emissions_by_year(a.fragments, a.current_settings)


def generic_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emissions against each building's limit, without penalty."""
    a = _audit(spark, tables_dir)
    return carbon.generic_compliance(a.emissions, a.current_settings)


def ll97_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emissions against each building's limit with the excess priced."""
    a = _audit(spark, tables_dir)
    return carbon.ll97_compliance(a.emissions, a.current_settings)


def evaluate_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each building's chosen compliance mode applied, also written, with the unknown modes as errors."""
    compliance, errors = (a := _audit(spark, tables_dir)).compliance
    outputs.publish(a, compliance_errors=errors)
    return outputs.published(a, "compliance", compliance)


def emissions_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings above their emissions limit, with the penalty at their rate."""
    a = _audit(spark, tables_dir)
    return carbon.emissions_screen(a.emissions, a.current_settings)


def compliance_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the recommended actions bring each building back under its yearly emissions limit."""
    a = _audit(spark, tables_dir)
    return carbon.compliance_plan(a.fragments, a.current_settings, recommendations.recommendation_details(a.ranked, a.catalog))


def intensity_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate site energy intensity percentiles per building type."""
    a = _audit(spark, tables_dir)
    return portfolio.intensity_percentiles(a.emissions, a.building_defaults)


# Summaries and reports ---------------------------------------------------------

def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures per audited building, also written."""
    a = _audit(spark, tables_dir)
    return outputs.published(a, "kpis", a.kpis)


def actual_vs_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual and expected usage series per building and fuel."""
    return reporting.actual_vs_expected(_audit(spark, tables_dir).expected)


def narrative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-sentence summary per building."""
    a = _audit(spark, tables_dir)
    return reporting.narrative(a.building_defaults, a.emissions, a.findings, a.ranked, a.compliance[0],
                               a.current_settings, a.expected)


def report_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title lines and building summary rows of each report."""
    a = _audit(spark, tables_dir)
    return reporting.report_building(a.building_defaults, a.current_uploads)


def report_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality outcome per building for the report."""
    return _audit(spark, tables_dir).report_quality


def report_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formatted KPI, emission and compliance report lines."""
    a = _audit(spark, tables_dir)
    return reporting.report_totals(a.building_defaults, a.kpis, a.emissions, a.compliance[0])


def report_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines per diagnostic finding."""
    return reporting.report_findings(_audit(spark, tables_dir).findings)


def report_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top six recommendations per building with a short trace."""
    return _audit(spark, tables_dir).report_actions


def audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text audit report per building."""
    a = _audit(spark, tables_dir)
    parts = [
        reporting.report_building(a.building_defaults, a.current_uploads),
        reporting.report_quality_lines(a.report_quality),
        reporting.report_totals(a.building_defaults, a.kpis, a.emissions, a.compliance[0]),
        reporting.report_findings(a.findings),
        reporting.report_action_lines(a.report_actions),
    ]
    return reporting.audit_report(parts)


def run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full audit with every intermediate result written; returns the KPI table."""
    return outputs.run_audit(spark, tables_dir).kpis


def incremental_audit(spark: SparkSession, tables_dir: str, since: dt.datetime = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The audit of all that arrived before ``since``, brought up to date by auditing again only what later rows touch."""
    tables = Tables(spark, tables_dir)
    arrival = {"bill_uploads": "uploaded_at", "utility_bills": "received_at", "audit_settings": "updated_at"}
    standing = StandingAudit(tables)
    standing.apply(**{name: getattr(tables, name).where(F.col(at) < F.lit(since)) for name, at in arrival.items()})
    standing.apply(**{name: getattr(tables, name).where(F.col(at) >= F.lit(since)) for name, at in arrival.items()})
    current = standing.current("kpis")
    return current.select("building_id", (F.col("step") > 0).alias("reaudited"), *current.drop("building_id", "step").columns)


def audit_lookup_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full audit on weather looked up by address or ZIP; returns the KPI table."""
    return outputs.run_lookup_audit(spark, tables_dir)


def write_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit records exported as JSON per record type; returns the records."""
    return outputs.write_results(_audit(spark, tables_dir))
