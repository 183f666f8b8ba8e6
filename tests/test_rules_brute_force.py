"""The seven diagnostic rules on generated portfolio data against a plain pandas reading."""

from __future__ import annotations

import os

import numpy as np

from meterlens.plans import jobs


def _grade(impact, support):
    sev = "high" if impact >= 0.75 else "medium" if impact >= 0.45 else "low"
    conf = "high" if support >= 0.8 else "medium" if support >= 0.5 else "low"
    return sev, conf


def _rules(rows, models):
    out = {}
    valid = rows[rows["usage_ratio"].notna()]
    elec, gas = valid[valid.utility_type == "electricity"], valid[valid.utility_type == "gas"]
    for code, part in [("high_electricity_relative_to_expected", elec), ("high_gas_relative_to_expected", gas)]:
        n = len(part)
        if n >= 3:
            share = (part.usage_ratio >= 1.1).mean()
            mean = part.usage_ratio.mean()
            if share >= 0.7 and mean >= 1.15:
                out[code] = _grade(min((mean - 1) / 0.35, 1), min((share - 0.7) / 0.3 + 0.55, 1))
    for code, part, flag in [("summer_electric_spike", elec, "is_summer"), ("winter_gas_spike", gas, "is_winter")]:
        season, other = part[part[flag]], part[~part[flag]]
        if len(season) >= 2 and len(other) >= 2:
            s, o = season.usage_ratio.mean(), other.usage_ratio.mean()
            if s >= 1.2 and s - o >= 0.15:
                out[code] = _grade(min((s - 1) / 0.4, 1), min(((s - o) / 0.35) * 0.7 + 0.2, 1))
    if len(elec) >= 4:
        rest = elec[~elec.is_summer]
        if len(rest) >= 3 and rest.usage_ratio.mean() >= 1.15:
            out["elevated_baseload"] = _grade(min((rest.usage_ratio.mean() - 1) / 0.3, 1),
                                              min((len(rest) / 6) * 0.6 + 0.25, 1))
    ordered = valid.sort_values(["billing_month", "utility_type", "upload_id", "source_row", "usage_ratio"])
    n = len(ordered)
    if n >= 6:
        r = ordered.usage_ratio.to_numpy()
        slope = np.polyfit(np.arange(n), r, 1)[0]
        delta = r[n // 2:].mean() - r[: n // 2].mean()
        if slope >= 0.03 or delta >= 0.12:
            out["negative_trend_over_time"] = _grade(min(max(delta, 0) / 0.35, 1), min(max(slope, 0) / 0.08, 1))
    share = rows.predicted_usage.isna().mean()
    heuristic = bool((models.model_type == "weather_normalized_heuristic").any())
    min_conf = models.confidence.min() if len(models) else None
    if share > 0.1 or len(rows) < 6 or (min_conf is not None and min_conf < 0.5) or heuristic:
        out["poor_data_quality_or_low_confidence"] = _grade(min(max(share, 0.2 if heuristic else 0) + 0.2, 1), 0.9)
    return out


def test_rules_match_pandas(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    merged = jobs.usage_ratios(spark, tables).toPandas()
    # Only whether a prediction is missing matters to the rules; usage is never null on accepted
    # fragments, so the gap is null exactly when the prediction is.
    merged["predicted_usage"] = np.where(merged.usage_gap.notna(), 1.0, np.nan)
    models = jobs.select_model(spark, tables).toPandas()
    expected = {}
    for b, rows in merged.groupby("building_id"):
        for code, grades in _rules(rows, models[models.building_id == b]).items():
            expected[(b, code)] = grades
    got = {(r["building_id"], r["code"]): (r["severity"], r["confidence"])
           for r in jobs.run_diagnostics(spark, tables).collect()}
    assert got == expected
