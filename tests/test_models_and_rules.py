"""Baselines, diagnostic rules, recommendations and carbon on small hand-built inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from meterlens.operators import baseline, carbon, diagnostics, recommendations
from meterlens.sources.settings import current_settings
from meterlens.sources.tables import AUDIT_SETTINGS

INPUT_SCHEMA = ("building_id long, utility_type string, upload_id long, source_row int, billing_month string, "
                "x1 double, x2 double, x3 double, x4 double, x5 double, w double, y double, usage double, "
                "floor_area_sqft double")


def _inputs(spark, rows):
    return spark.createDataFrame(rows, INPUT_SCHEMA)


def test_heuristic_models(spark):
    # Electricity: area 10,000, intensities 1.2 and 1.1 at CDD 0; gas: area 20,000 at HDD 40 and 32.
    train = _inputs(spark, [
        (1, "electricity", 1, 2, "2025-01", 1.0, 0.0, 30.0, 0.0, 1.0, 0.0, 1.2, 12000.0, 10000.0),
        (1, "electricity", 1, 3, "2025-02", 2.0, 0.0, 25.0, 0.0, 1.0, 0.0, 1.1, 11000.0, 10000.0),
        (2, "gas", 2, 2, "2025-01", 1.0, 40.0, 0.0, 1.0, 1.0, 40.0, 0.08, 1600.0, 20000.0),
        (2, "gas", 2, 3, "2025-02", 2.0, 32.0, 0.0, 1.0, 1.0, 32.0, 0.07, 1400.0, 20000.0),
    ])
    models = baseline.fit_models(train)
    got = {r["utility_type"]: r for r in models.collect()}
    assert got["electricity"]["model_type"] == baseline.HEURISTIC
    assert got["electricity"]["confidence"] == pytest.approx(0.28)
    score = _inputs(spark, [
        (1, "electricity", 9, 2, "2025-07", 7.0, 18.0, 0.0, 1.0, 0.0, 18.0, None, 0.0, 10000.0),
        (2, "gas", 9, 3, "2025-12", 12.0, 45.0, 0.0, 1.0, 1.0, 45.0, None, 0.0, 20000.0),
    ])
    scored = {r["utility_type"]: r for r in baseline.score(score, models).collect()}
    assert scored["electricity"]["predicted_usage"] == pytest.approx(218500.0)
    assert scored["gas"]["predicted_usage"] == pytest.approx(1864.864865, abs=1e-6)


def _regression_rows(rng, building_id, n, collinear=False, null_weather=0):
    rows = []
    for i in range(n):
        month = i % 12 + 1
        cdd = max(rng.normal(5, 4), 0.0)
        hdd = 0.0 if collinear else max(rng.normal(20, 8), 0.0)
        summer = 1.0 if month in (6, 7, 8) else 0.0
        winter = 1.0 if month in (12, 1, 2) else 0.0
        y = 0.5 + 0.01 * month + 0.02 * cdd + 0.005 * hdd + 0.1 * summer + rng.normal(0, 0.01)
        x2, x3 = (None, None) if i < null_weather else (cdd, hdd)
        rows.append((building_id, "electricity", 1, i + 2, f"2024-{month:02d}", float(month), x2, x3,
                     summer, winter, x2, y, y * 1000.0, 1000.0))
    return rows


def test_regression_matches_least_squares(spark):
    rng = np.random.default_rng(7)
    rows = (_regression_rows(rng, 1, 30) + _regression_rows(rng, 2, 24, collinear=True)
            + _regression_rows(rng, 3, 20, null_weather=4))
    inputs = _inputs(spark, rows)
    models = baseline.fit_models(inputs)
    scored = baseline.score(inputs, models).toPandas()
    frame = pd.DataFrame(rows, columns=[f.split()[0] for f in INPUT_SCHEMA.split(", ")])
    for b, group in frame.groupby("building_id"):
        x = group[["x1", "x2", "x3", "x4", "x5"]].astype(float)
        x = x.fillna(x.median()).fillna(0.0).to_numpy()
        design = np.column_stack([np.ones(len(x)), x])
        coef, *_ = np.linalg.lstsq(design, group["y"].to_numpy(), rcond=None)
        expected = design @ coef
        got = scored[scored.building_id == b].sort_values("source_row")["model_intensity"].to_numpy()
        np.testing.assert_allclose(got, expected, atol=1e-9)
        residuals = group["y"].to_numpy() - got
        assert abs(residuals.sum()) < 1e-8


RATIO_SCHEMA = ("building_id long, utility_type string, upload_id long, source_row int, billing_month string, "
                "usage double, predicted_usage double")


def _findings(spark, rows, selection_rows=None):
    expected = spark.createDataFrame(rows, RATIO_SCHEMA)
    selection = spark.createDataFrame(
        selection_rows or [(b, "electricity", 20, baseline.REGRESSION, "regression", 0.9)
                           for b in {r[0] for r in rows}],
        "building_id long, utility_type string, n_rows long, model_type string, training_mode string, "
        "confidence double")
    stats = diagnostics.building_stats(diagnostics.usage_ratios(expected), selection)
    return {(r["building_id"], r["code"]): r for r in diagnostics.findings(stats).collect()}


def _series(building_id, utility, months, usages, expected=1000.0):
    return [(building_id, utility, 1, i + 2, f"2025-{m:02d}", float(u), expected)
            for i, (m, u) in enumerate(zip(months, usages))]


def test_high_usage_and_baseload(spark):
    got = _findings(spark, _series(1, "electricity", [1, 2, 3, 4, 5], [1300, 1280, 1250, 1220, 1240]))
    high = got[(1, "high_electricity_relative_to_expected")]
    assert (high["severity"], high["confidence"]) == ("medium", "high")
    evidence = {e["key"]: e for e in high["evidence"]}
    assert evidence["mean_usage_ratio"]["num"] == pytest.approx(1.258)
    assert evidence["months_evaluated"]["text"] == "5"
    base = got[(1, "elevated_baseload")]
    assert (base["severity"], base["confidence"]) == ("high", "medium")
    assert (1, "summer_electric_spike") not in got


def test_summer_spike(spark):
    got = _findings(spark, _series(1, "electricity", [1, 4, 7, 8, 10], [980, 1005, 1500, 1480, 990]))
    spike = got[(1, "summer_electric_spike")]
    assert (spike["severity"], spike["confidence"]) == ("high", "high")
    ev = {e["key"]: e["num"] for e in spike["evidence"]}
    assert ev["seasonal_mean_usage_ratio"] == pytest.approx(1.49)
    assert ev["off_season_mean_usage_ratio"] == pytest.approx(0.992)


def test_trend(spark):
    got = _findings(spark, _series(1, "electricity", [1, 2, 3, 4, 5, 6], [980, 1020, 1100, 1175, 1240, 1310]))
    trend = got[(1, "negative_trend_over_time")]
    ev = {e["key"]: e for e in trend["evidence"]}
    assert ev["trend_slope_ratio_per_month"]["num"] == pytest.approx(0.0681)
    assert ev["ratio_delta"]["num"] == pytest.approx(0.208)
    assert (trend["severity"], trend["confidence"]) == ("medium", "high")
    assert (1, "summer_electric_spike") not in got


def test_low_confidence(spark):
    rows = [(1, "gas", 1, i + 2, f"2025-{i + 1:02d}", u, p) for i, (u, p) in
            enumerate([(500.0, 480.0), (530.0, 500.0), (400.0, 390.0)])]
    got = _findings(spark, rows, [(1, "gas", 3, baseline.HEURISTIC, "heuristic_fallback", 0.32)])
    quality = got[(1, "poor_data_quality_or_low_confidence")]
    assert (quality["severity"], quality["confidence"]) == ("low", "high")
    ev = {e["key"]: e["text"] for e in quality["evidence"]}
    assert ev == {"row_count": "3", "missing_predicted_share": "0.0", "minimum_model_confidence": "0.32",
                  "uses_heuristic_model": "True"}


FINDING_SCHEMA = ("building_id long, rule_order int, code string, title string, description string, "
                  "severity string, confidence string, "
                  "evidence array<struct<key:string,num:double,text:string>>")


def _ranked(spark, findings):
    df = spark.createDataFrame(findings, FINDING_SCHEMA)
    matched = recommendations.match_recommendations(df, recommendations.catalog(spark))
    return recommendations.rank_recommendations(recommendations.score_recommendations(matched))


def test_ranking_scores_and_ties(spark):
    ranked = _ranked(spark, [
        (1, 3, "elevated_baseload", "t", "d", "high", "high", []),
        (1, 7, "poor_data_quality_or_low_confidence", "t", "d", "low", "high", []),
        (2, 4, "high_gas_relative_to_expected", "t", "d", "medium", "medium", []),
        (2, 6, "negative_trend_over_time", "t", "d", "medium", "medium", []),
        (3, 2, "summer_electric_spike", "t", "d", "high", "low", []),
        (3, 3, "elevated_baseload", "t", "d", "medium", "medium", []),
    ]).orderBy("building_id", "rank").collect()
    by_building = {}
    for r in ranked:
        by_building.setdefault(r["building_id"], []).append((r["recommendation_code"], r["ranking_score"]))
    assert by_building[1] == [("after_hours_load_reduction", 46.575), ("plug_load_controls", 18.9),
                              ("improve_metering_and_data_quality", 11.212)]
    assert [c for c, _ in by_building[2]] == ["boiler_reset_review", "performance_drift_investigation",
                                              "combustion_tune_up"]
    assert [s for _, s in by_building[2]] == [19.09, 11.467, 10.8]
    codes3 = [c for c, _ in by_building[3]]
    assert codes3.index("plug_load_controls") < codes3.index("cooling_plant_optimization")


def test_audit_trace_lines(spark):
    ranked = _ranked(spark, [(1, 3, "elevated_baseload", "t", "d", "high", "medium", [
        ("non_summer_month_count", 9.0, "9"), ("non_summer_mean_usage_ratio", 3.674, "3.674")])])
    lines = recommendations.audit_trace(ranked).where("recommendation_code = 'plug_load_controls'") \
        .orderBy("line_no").collect()
    assert [r["line"] for r in lines] == [
        "Diagnostic code: elevated_baseload", "Diagnostic severity: high", "Diagnostic confidence: medium",
        "Evidence - non_summer_month_count: 9", "Evidence - non_summer_mean_usage_ratio: 3.674"]


def _settings(spark, rows):
    return current_settings(spark.createDataFrame(rows, AUDIT_SETTINGS))


def test_emissions_and_compliance(spark):
    import datetime as dt
    ts = dt.datetime(2025, 1, 1)
    fragments = spark.createDataFrame(
        [(1, "electricity", 12000.0, "kwh"), (1, "gas", 800.0, "therms"),
         (2, "electricity", 10.0, "kwh"), (3, "gas", 1.0, "therms"), (4, "electricity", 5.0, "kwh")],
        "building_id long, utility_type string, usage double, usage_unit string")
    settings = _settings(spark, [
        (1, ts, None, None, 0.00025, 0.005, "generic", 5.0, None),
        (2, ts, None, None, None, None, "NYC LL97", 0.0, 100.0),
        (3, ts, None, None, None, None, " none", 1.0, None),
        (4, ts, None, None, None, None, "none", 1.0, None),
    ])
    emitted = {r["building_id"]: r for r in carbon.emissions(fragments, settings).collect()}
    assert emitted[1]["annual_emissions_mtco2e"] == pytest.approx(7.0)
    assert emitted[2]["electricity_mtco2e"] == pytest.approx(0.00289, abs=1e-6)
    result, errors = carbon.evaluate_compliance(carbon.emissions(fragments, settings), settings)
    rows = {r["building_id"]: r for r in result.collect()}
    assert rows[1]["mode"] == "generic" and rows[1]["excess_emissions_mtco2e"] == pytest.approx(2.0)
    assert rows[1]["penalty_estimate_usd"] == 0.0 and rows[1]["compliant"] is False
    assert rows[2]["mode"] == "nyc_ll97" and rows[2]["penalty_estimate_usd"] == pytest.approx(0.29)
    assert set(rows) == {1, 2}
    assert [r["building_id"] for r in errors.collect()] == [3]


def test_ll97_penalty_example(spark):
    import datetime as dt
    ts = dt.datetime(2025, 1, 1)
    emitted = spark.createDataFrame([(1, 52.5), (2, 38.2), (3, 40.0)],
                                    "building_id long, annual_emissions_mtco2e double")
    settings = _settings(spark, [(b, ts, None, None, None, None, "nyc ll97", 40.0, None) for b in (1, 2, 3)])
    rows = {r["building_id"]: r for r in carbon.ll97_compliance(emitted, settings).collect()}
    assert rows[1]["excess_emissions_mtco2e"] == 12.5 and rows[1]["penalty_estimate_usd"] == 3350.0
    assert rows[2]["excess_emissions_mtco2e"] == 0.0 and rows[2]["compliant"] is True
    assert rows[3]["compliant"] is True
    screen = carbon.emissions_screen(emitted, settings).collect()
    assert [r["building_id"] for r in screen] == [1]


def test_positions_match_a_full_sort(spark):
    from meterlens.operators.ordering import with_group_positions
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 5, size=400)
    keys[:200] = 0  # one hot group holding half the rows
    frame = pd.DataFrame({"g": keys, "a": rng.integers(0, 30, size=400), "b": rng.normal(size=400)})
    df = spark.createDataFrame(frame).repartition(7)
    got = with_group_positions(df, ["g"], ["a", "b"], "pos", "n").toPandas()
    frame = frame.sort_values(["g", "a", "b"]).reset_index(drop=True)
    frame["pos"] = frame.groupby("g").cumcount()
    merged = got.merge(frame, on=["g", "a", "b"], suffixes=("", "_expected"))
    assert len(merged) == 400
    assert (merged["pos"] == merged["pos_expected"]).all()
    assert (merged["n"] == merged.groupby("g")["g"].transform("size")).all()
