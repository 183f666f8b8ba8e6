"""Diagnostic rules over actual-to-expected usage ratios.

Six of the seven rules need only counts, sums and means per building, so they
share one aggregate (partial aggregation keeps a large building spread over
many tasks).  The trend rule needs each row's position in time order.  A window
numbers the rows of most buildings; those of very large ones come from
:func:`with_group_positions`, which never sorts a whole building in one task.
The findings table is one generator over the per-building statistics, in fixed
rule order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.config import RULES, DiagnosticSettings
from meterlens.functions.columns import cap1, confidence_label, number_text, round_half_even, severity_label
from meterlens.operators.baseline import HEURISTIC
from meterlens.operators.features import month_index
from meterlens.operators.ordering import with_group_positions

LARGE_BUILDING = 200_000  # rows; beyond, a building's rows are put in order by many tasks

RULE_BY_ORDER = {r.order: r for r in RULES}


def usage_ratios(expected: DataFrame) -> DataFrame:
    """Ratio and gap of actual to expected usage per row, with summer and winter flags."""
    m = month_index(F.col("billing_month"))
    p = F.col("predicted_usage")
    return expected.select(
        "building_id", "utility_type", "upload_id", "source_row", "billing_month", "usage", "predicted_usage",
        F.when(p > 0, F.col("usage") / p).alias("usage_ratio"),
        (F.col("usage") - p).alias("usage_gap"),
        m.isin(6, 7, 8).alias("is_summer"),
        m.isin(12, 1, 2).alias("is_winter"))


def _trend_stats(ratios: DataFrame) -> DataFrame:
    """Per building: slope of the ratio on row position and early/late means (non-null ratios)."""
    rows = ratios.where(F.col("usage_ratio").isNotNull()).select(
        "building_id", "billing_month", "utility_type", "upload_id", "source_row", "usage_ratio")
    order = ["billing_month", "utility_type", "upload_id", "source_row", "usage_ratio"]
    # At most one building per LARGE_BUILDING rows, so the list is short.
    large = F.broadcast(rows.groupBy("building_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LARGE_BUILDING).select("building_id"))
    building = Window.partitionBy("building_id")
    small = rows.join(large, "building_id", "left_anti").select(
        "building_id", "usage_ratio", (F.row_number().over(building.orderBy(*order)) - 1).alias("pos"), F.count(F.lit(1)).over(building).alias("n_all"))
    spread = with_group_positions(rows.join(large, "building_id", "left_semi"), ["building_id"], order, "pos", "n_all")
    return _slopes_and_means(small).unionByName(_slopes_and_means(spread))


def _slopes_and_means(positioned: DataFrame) -> DataFrame:
    early = F.col("pos") < F.floor(F.col("n_all") / 2)
    return positioned.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("t_n"),
        F.regr_slope("usage_ratio", F.col("pos").cast("double")).alias("t_slope"),
        F.avg(F.when(early, F.col("usage_ratio"))).alias("t_early"),
        F.avg(F.when(~early, F.col("usage_ratio"))).alias("t_late"))


def building_stats(ratios: DataFrame, selection: DataFrame,
                   settings: DiagnosticSettings = DiagnosticSettings()) -> DataFrame:
    """One row per building with every statistic the rules need."""
    r = F.col("usage_ratio")
    valid = r.isNotNull()
    elec = F.col("utility_type") == "electricity"
    gas = F.col("utility_type") == "gas"
    summer, winter = F.col("is_summer"), F.col("is_winter")

    def n(cond: Column) -> Column:
        return F.count_if(cond & valid)

    def mean(cond: Column) -> Column:
        return F.avg(F.when(cond & valid, r))

    stats = ratios.groupBy("building_id").agg(
        n(elec).alias("e_n"), F.count_if(elec & valid & (r >= settings.high_ratio)).alias("e_hi"), mean(elec).alias("e_mean"),
        n(elec & summer).alias("es_n"), mean(elec & summer).alias("es_mean"),
        n(elec & ~summer).alias("eo_n"), mean(elec & ~summer).alias("eo_mean"),
        n(gas).alias("g_n"), F.count_if(gas & valid & (r >= settings.high_ratio)).alias("g_hi"), mean(gas).alias("g_mean"),
        n(gas & winter).alias("gw_n"), mean(gas & winter).alias("gw_mean"),
        n(gas & ~winter).alias("go_n"), mean(gas & ~winter).alias("go_mean"),
        F.count(F.lit(1)).alias("q_rows"),
        F.count_if(F.col("predicted_usage").isNull()).alias("q_missing"))
    models = selection.groupBy("building_id").agg(
        F.min("confidence").alias("q_min_conf"),
        F.bool_or(F.col("model_type") == HEURISTIC).alias("q_heuristic"))
    return (stats.join(_trend_stats(ratios), "building_id", "left")
            .join(models, "building_id", "left"))


@dataclass(frozen=True)
class RuleOutput:
    order: int
    fires: Column
    impact: Column
    support: Column
    evidence: list[tuple[str, Column, str]]  # (key, value, kind) with kind int, r3, r4 or bool


def _high_usage(prefix: str, order: int, s: DiagnosticSettings) -> RuleOutput:
    cnt, hi, mean = F.col(f"{prefix}_n"), F.col(f"{prefix}_hi"), F.col(f"{prefix}_mean")
    share = hi / F.when(cnt > 0, cnt)
    fires = (cnt >= s.high_min_rows) & (share >= s.high_share) & (mean >= s.high_mean)
    return RuleOutput(order, fires, cap1((mean - 1) / 0.35), cap1((share - 0.7) / 0.3 + 0.55), [
        ("months_evaluated", cnt, "int"),
        ("share_months_above_110pct_expected", share, "r3"),
        ("mean_usage_ratio", mean, "r3"),
    ])


def _spike(season: str, other: str, order: int, s: DiagnosticSettings) -> RuleOutput:
    s_n, s_mean = F.col(f"{season}_n"), F.col(f"{season}_mean")
    o_n, o_mean = F.col(f"{other}_n"), F.col(f"{other}_mean")
    delta = s_mean - o_mean
    fires = (s_n >= s.spike_min_rows) & (o_n >= s.spike_min_rows) & (s_mean >= s.spike_mean) & (delta >= s.spike_delta)
    return RuleOutput(order, fires, cap1((s_mean - 1) / 0.4), cap1((delta / 0.35) * 0.7 + 0.2), [
        ("seasonal_mean_usage_ratio", s_mean, "r3"),
        ("off_season_mean_usage_ratio", o_mean, "r3"),
        ("ratio_delta", delta, "r3"),
        ("seasonal_month_count", s_n, "int"),
    ])


def _baseload(s: DiagnosticSettings) -> RuleOutput:
    k, m = F.col("eo_n"), F.col("eo_mean")
    fires = (F.col("e_n") >= s.baseload_min_rows) & (k >= s.baseload_min_months) & (m >= s.baseload_mean)
    return RuleOutput(3, fires, cap1((m - 1) / 0.3), cap1((k / 6) * 0.6 + 0.25), [
        ("non_summer_month_count", k, "int"),
        ("non_summer_mean_usage_ratio", m, "r3"),
    ])


def _trend(s: DiagnosticSettings) -> RuleOutput:
    slope, early, late = F.col("t_slope"), F.col("t_early"), F.col("t_late")
    delta = late - early
    fires = (F.coalesce(F.col("t_n"), F.lit(0)) >= s.trend_min_rows) & ((slope >= s.trend_slope) | (delta >= s.trend_delta))
    return RuleOutput(6, fires, cap1(F.greatest(delta, F.lit(0.0)) / 0.35),
                      cap1(F.greatest(slope, F.lit(0.0)) / 0.08), [
        ("trend_slope_ratio_per_month", slope, "r4"),
        ("early_period_mean_ratio", early, "r3"),
        ("late_period_mean_ratio", late, "r3"),
        ("ratio_delta", delta, "r3"),
    ])


def _quality(s: DiagnosticSettings) -> RuleOutput:
    rows = F.col("q_rows")
    share = F.col("q_missing") / rows
    min_conf = F.col("q_min_conf")
    heuristic = F.coalesce(F.col("q_heuristic"), F.lit(False))
    fires = ((share > s.quality_missing_share) | (rows < s.quality_min_rows)
             | F.coalesce(min_conf < s.quality_min_confidence, F.lit(False)) | heuristic)
    impact = cap1(F.greatest(share, F.when(heuristic, F.lit(0.2)).otherwise(F.lit(0.0))) + 0.2)
    return RuleOutput(7, fires, impact, F.lit(0.9), [
        ("row_count", rows, "int"),
        ("missing_predicted_share", share, "r3"),
        ("minimum_model_confidence", min_conf, "r3"),
        ("uses_heuristic_model", heuristic, "bool"),
    ])


def rule_outputs(s: DiagnosticSettings = DiagnosticSettings()) -> list[RuleOutput]:
    return [_high_usage("e", 1, s), _spike("es", "eo", 2, s), _baseload(s), _high_usage("g", 4, s),
            _spike("gw", "go", 5, s), _trend(s), _quality(s)]


def _evidence_value(value: Column, kind: str) -> Column:
    if kind == "int":
        return value.cast("long")
    if kind == "bool":
        return value
    return round_half_even(value, 4 if kind == "r4" else 3)


def _evidence_entry(key: str, value: Column, kind: str) -> Column:
    v = _evidence_value(value, kind)
    if kind == "int":
        num, text = v.cast("double"), F.coalesce(v.cast("string"), F.lit("None"))
    elif kind == "bool":
        num = F.when(v, 1.0).otherwise(0.0)
        text = F.when(v, "True").otherwise("False")
    else:
        num, text = v, number_text(v, 4 if kind == "r4" else 3)
    return F.struct(F.lit(key).alias("key"), num.alias("num"), text.alias("text"))


def rule_table(stats: DataFrame, order: int, settings: DiagnosticSettings = DiagnosticSettings()) -> DataFrame:
    """Buildings where one rule fires, with its evidence columns, scores and grades."""
    rule = rule_outputs(settings)[order - 1]
    cols = [_evidence_value(v, kind).alias(k) for k, v, kind in rule.evidence]
    return stats.where(F.coalesce(rule.fires, F.lit(False))).select(
        "building_id", *cols, rule.impact.alias("impact"), rule.support.alias("support"),
        severity_label(rule.impact).alias("severity"), confidence_label(rule.support).alias("confidence"))


def findings(stats: DataFrame, settings: DiagnosticSettings = DiagnosticSettings()) -> DataFrame:
    """All findings per building in fixed rule order, with scores, grades and ordered evidence."""
    entries = []
    for rule in rule_outputs(settings):
        meta = RULE_BY_ORDER[rule.order]
        entries.append(F.when(F.coalesce(rule.fires, F.lit(False)), F.struct(
            F.lit(rule.order).alias("rule_order"), F.lit(meta.code).alias("code"),
            F.lit(meta.title).alias("title"), F.lit(meta.description).alias("description"),
            rule.impact.alias("impact"), rule.support.alias("support"),
            severity_label(rule.impact).alias("severity"), confidence_label(rule.support).alias("confidence"),
            F.array(*[_evidence_entry(k, v, kind) for k, v, kind in rule.evidence]).alias("evidence"))))
    return stats.select("building_id", F.inline(F.array_compact(F.array(*entries))))


FINDING_COLUMNS = ["building_id", "rule_order", "code", "title", "description", "severity", "confidence", "evidence"]
