"""KPIs, chart series, narrative summaries and audit report lines.

Report content is produced as rows of ``(building_id, section_order, section,
line_order, label, text)``, so any renderer (PDF, HTML, plain text) can lay
it out.  Every per-building collection here is bounded: at most seven
findings, a fixed number of recommendations per finding, and a fixed number
of lines per section.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.functions.columns import exact_sum, round_half_even
from meterlens.operators.recommendations import trace_lines

REPORT_COLUMNS = ["building_id", "section_order", "section", "line_order", "label", "text"]

DISCLAIMER = ("Screening-level estimate from utility bills and monthly weather; savings ranges are indicative "
              "and should be confirmed by an on-site assessment.")


def kpis(expected: DataFrame, emitted: DataFrame, findings: DataFrame, ranked: DataFrame,
         compliance: DataFrame) -> DataFrame:
    """Headline figures per building with expected-usage rows."""
    elec = F.col("utility_type") == "electricity"
    gas = F.col("utility_type") == "gas"
    sums = expected.groupBy("building_id").agg(
        exact_sum(F.when(elec, F.col("usage"))).alias("_e"),
        exact_sum(F.when(gas, F.col("usage"))).alias("_g"),
        F.sum(F.when(elec, F.col("predicted_usage"))).alias("_ep"),
        F.sum(F.when(gas, F.col("predicted_usage"))).alias("_gp"))
    counts_f = findings.groupBy("building_id").agg(F.count(F.lit(1)).alias("_nf"))
    counts_r = ranked.groupBy("building_id").agg(F.count(F.lit(1)).alias("_nr"))

    def one(c: Column) -> Column:
        return round_half_even(c, 1)

    zero = F.lit(0.0)
    return (sums
            .join(emitted.select("building_id", "annual_emissions_mtco2e"), "building_id", "left")
            .join(counts_f, "building_id", "left")
            .join(counts_r, "building_id", "left")
            .join(compliance.select("building_id", "penalty_estimate_usd"), "building_id", "left")
            .select("building_id",
                    one(F.coalesce(F.col("_e"), zero)).alias("annual_electricity_kwh"),
                    one(F.coalesce(F.col("_g"), zero)).alias("annual_gas_therms"),
                    one(F.coalesce(F.col("_e"), zero) - F.coalesce(F.col("_ep"), zero)).alias("electricity_gap_kwh"),
                    one(F.coalesce(F.col("_g"), zero) - F.coalesce(F.col("_gp"), zero)).alias("gas_gap_therms"),
                    "annual_emissions_mtco2e",
                    F.coalesce(F.col("_nf"), F.lit(0)).cast("long").alias("diagnostic_count"),
                    F.coalesce(F.col("_nr"), F.lit(0)).cast("long").alias("recommendation_count"),
                    "penalty_estimate_usd"))


def actual_vs_expected(expected: DataFrame) -> DataFrame:
    """Chart series: actual and expected usage per row, not regrouped by month."""
    return expected.select("building_id", "utility_type", "billing_month",
                           F.col("usage").alias("actual"), F.col("predicted_usage").alias("expected"))


def _fmt(c: Column, places: int) -> Column:
    return F.format_number(c, places)


def narrative(buildings: DataFrame, emitted: DataFrame, findings: DataFrame, ranked: DataFrame,
              compliance: DataFrame, modes: DataFrame, audited: DataFrame) -> DataFrame:
    """Five plain sentences per building, also for one that could not be audited."""
    leading = findings.groupBy("building_id").agg(
        F.array_join(F.slice(F.array_sort(F.collect_list(F.struct("rule_order", "title"))), 1, 3)["title"],
                     "; ").alias("_titles"))
    top = ranked.where(F.col("rank") == 1).select("building_id", F.col("title").alias("_top"))
    joined = (buildings.select("building_id", "building_name", "building_type")
              .join(audited.select("building_id").distinct().withColumn("_audited", F.lit(True)), "building_id", "left")
              .join(emitted.select("building_id", "annual_emissions_mtco2e"), "building_id", "left")
              .join(leading, "building_id", "left")
              .join(top, "building_id", "left")
              .join(compliance.select("building_id", "compliant", "excess_emissions_mtco2e",
                                      "penalty_estimate_usd", "mode"), "building_id", "left")
              .join(modes.select("building_id", "compliance_mode"), "building_id", "left"))
    source = F.when(F.col("_audited"), "was audited from its uploaded utility bills and supplied monthly weather.") \
        .otherwise("could not be audited from its uploaded utility bills.")
    s1 = F.format_string("%s (%s) %s", F.col("building_name"), F.col("building_type"), source)
    s2 = F.when(F.col("annual_emissions_mtco2e").isNull(), F.lit("Estimated emissions are unavailable.")) \
        .otherwise(F.concat(F.lit("Estimated emissions over the billing history are "),
                            _fmt(F.col("annual_emissions_mtco2e"), 2), F.lit(" mtCO2e.")))
    s3 = F.when(F.col("_audited").isNull(), F.lit("Diagnostic rules were not applied.")) \
        .when(F.col("_titles").isNull(), F.lit("No diagnostic rule flagged this building.")) \
        .otherwise(F.concat(F.lit("Leading findings: "), F.col("_titles"), F.lit(".")))
    s4 = F.when(F.col("_top").isNull(), F.lit("No action is recommended at this time.")) \
        .otherwise(F.concat(F.lit("Top recommendation: "), F.col("_top"), F.lit(".")))
    s5 = (F.when(F.col("mode").isNull() & (F.coalesce(F.col("compliance_mode"), F.lit("none")) != "none"),
                 F.lit("Compliance could not be evaluated with the building's settings."))
          .when(F.col("mode").isNull(), F.lit("Compliance evaluation is off."))
          .when(F.col("compliant"), F.lit("Emissions are within the configured limit."))
          .otherwise(F.concat(F.lit("Emissions exceed the limit by "), _fmt(F.col("excess_emissions_mtco2e"), 2),
                              F.lit(" mtCO2e, with an estimated penalty of $"),
                              _fmt(F.col("penalty_estimate_usd"), 2), F.lit("."))))
    return joined.select("building_id", F.concat_ws(" ", s1, s2, s3, s4, s5).alias("narrative"))


def _line(section_order: int, section: str, line_order: int, label: str | Column, text: Column) -> Column:
    lab = F.lit(label) if isinstance(label, str) else label
    return F.struct(F.lit(section_order).alias("section_order"), F.lit(section).alias("section"),
                    F.lit(line_order).alias("line_order"), lab.cast("string").alias("label"),
                    text.cast("string").alias("text"))


def report_key(name: Column) -> Column:
    """File-friendly report key: lower-cased name with spaces as underscores."""
    return F.regexp_replace(F.lower(name), " ", "_")


def report_building(defaults: DataFrame, uploads: DataFrame) -> DataFrame:
    """Title lines and building summary rows, with the building's input source."""
    files = uploads.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("_files"), F.max("uploaded_at").alias("_last"))
    joined = defaults.join(files, "building_id", "left")
    lines = F.array(
        _line(1, "title", 1, "", F.lit("Energy Audit Report")),
        _line(1, "title", 2, "", F.col("building_name")),
        _line(1, "title", 3, "Report key", report_key(F.col("building_name"))),
        _line(2, "building", 1, "Building name", F.col("building_name")),
        _line(2, "building", 2, "Building type", F.col("building_type")),
        _line(2, "building", 3, "Address", F.col("address")),
        _line(2, "building", 4, "Floor area (sq ft)", _fmt(F.col("floor_area_sqft"), 0)),
        _line(2, "building", 5, "Year built", F.col("year_built").cast("string")),
        _line(2, "building", 6, "Input source",
              F.format_string("%d uploaded bill file(s), latest %s", F.coalesce(F.col("_files"), F.lit(0)),
                              F.coalesce(F.date_format("_last", "yyyy-MM-dd"), F.lit("none")))),
    )
    return joined.select("building_id", F.inline(lines))


def report_quality(messages: DataFrame) -> DataFrame:
    """Data-quality outcome per building: clean, notes only, or a count of issues."""
    per = messages.groupBy("building_id").agg(
        F.count_if(F.col("level") != "info").alias("issue_count"), F.count(F.lit(1)).alias("_all"))
    outcome = (F.when(F.col("issue_count") > 0, "issues").when(F.col("_all") > 0, "info_only")
               .otherwise("no_messages"))
    note = (F.when(F.col("issue_count") > 0,
                   F.format_string("%d data issue(s) were found in the uploaded bills.", F.col("issue_count")))
            .when(F.col("_all") > 0, F.lit("Only informational notes were recorded; no data issues were found."))
            .otherwise(F.lit("No validation messages were recorded.")))
    return per.select("building_id", F.col("issue_count").cast("long"), outcome.alias("outcome"), note.alias("note"))


def report_quality_lines(quality: DataFrame) -> DataFrame:
    return quality.select("building_id", F.inline(F.array(
        _line(3, "data_quality", 1, "Data quality", F.col("note")))))


def report_totals(buildings: DataFrame, kpi: DataFrame, emitted: DataFrame, compliance: DataFrame) -> DataFrame:
    """Formatted KPI, emission and compliance lines per building, or a note when a part is unavailable."""
    joined = (buildings.select("building_id").join(kpi.withColumn("_audited", F.lit(True)), "building_id", "left")
              .join(emitted.select("building_id", "electricity_mtco2e", "gas_mtco2e",
                                      F.col("annual_emissions_mtco2e").alias("_total")), "building_id", "left")
              .join(compliance.select("building_id", "mode", F.col("annual_emissions_mtco2e").alias("_c_emit"),
                                      "emissions_limit_mtco2e", "excess_emissions_mtco2e",
                                      F.col("penalty_estimate_usd").alias("_c_pen"), "compliant"),
                    "building_id", "left"))
    kpi_lines = F.when(F.col("_audited").isNull(), F.array(
        _line(4, "kpis", 1, "Key figures", F.lit("Key figures are unavailable for this building.")))).otherwise(F.array(
            _line(4, "kpis", 1, "Annual electricity (kWh)", _fmt(F.col("annual_electricity_kwh"), 1)),
            _line(4, "kpis", 2, "Annual gas (therms)", _fmt(F.col("annual_gas_therms"), 1)),
            _line(4, "kpis", 3, "Electricity gap (kWh)", _fmt(F.col("electricity_gap_kwh"), 1)),
            _line(4, "kpis", 4, "Gas gap (therms)", _fmt(F.col("gas_gap_therms"), 1)),
            _line(4, "kpis", 5, "Annual emissions (mtCO2e)", _fmt(F.col("annual_emissions_mtco2e"), 3)),
            _line(4, "kpis", 6, "Diagnostics", F.col("diagnostic_count").cast("string")),
            _line(4, "kpis", 7, "Recommendations", F.col("recommendation_count").cast("string"))))
    carbon = F.when(F.col("_total").isNull(), F.array(
        _line(7, "carbon", 1, "Carbon", F.lit("Emissions are unavailable for this building.")))).otherwise(F.array(
            _line(7, "carbon", 1, "Electricity emissions (mtCO2e)", _fmt(F.col("electricity_mtco2e"), 3)),
            _line(7, "carbon", 2, "Gas emissions (mtCO2e)", _fmt(F.col("gas_mtco2e"), 3)),
            _line(7, "carbon", 3, "Total emissions (mtCO2e)", _fmt(F.col("_total"), 3))))
    comp = F.when(F.col("mode").isNull(), F.array(
        _line(7, "compliance", 4, "Compliance", F.lit("Compliance evaluation is off or unavailable.")))).otherwise(F.array(
            _line(7, "compliance", 4, "Compliance mode", F.col("mode")),
            _line(7, "compliance", 5, "Emissions limit (mtCO2e)", _fmt(F.col("emissions_limit_mtco2e"), 3)),
            _line(7, "compliance", 6, "Excess emissions (mtCO2e)", _fmt(F.col("excess_emissions_mtco2e"), 3)),
            _line(7, "compliance", 7, "Estimated penalty (USD)", _fmt(F.col("_c_pen"), 2)),
            _line(7, "compliance", 8, "Compliant", F.when(F.col("compliant"), "Yes").otherwise("No"))))
    return joined.select("building_id", F.inline(F.concat(kpi_lines, carbon, comp)))


def report_findings(findings: DataFrame) -> DataFrame:
    """Per finding: its title, grades and first three evidence pairs with title-cased labels."""
    evidence = F.array_join(F.transform(
        F.slice(F.col("evidence"), 1, 3),
        lambda e: F.concat(F.initcap(F.regexp_replace(e["key"], "_", " ")), F.lit(": "), e["text"])), "; ")
    return findings.select(
        "building_id", F.lit(5).alias("section_order"), F.lit("findings").alias("section"),
        F.col("rule_order").alias("line_order"), F.col("title").alias("label"),
        F.format_string("Severity: %s; Confidence: %s; %s", F.col("severity"), F.col("confidence"),
                        evidence).alias("text"))


def report_actions(ranked: DataFrame, limit: int = 6) -> DataFrame:
    """Top recommendations per building with their first five trace lines."""
    return ranked.where(F.col("rank") <= limit).select(
        "building_id", "rank", "recommendation_code", "title", "ranking_score",
        F.array_join(F.slice(trace_lines(), 1, 5), "; ").alias("trace_text"))


def report_action_lines(actions: DataFrame) -> DataFrame:
    return actions.select(
        "building_id", F.lit(6).alias("section_order"), F.lit("recommendations").alias("section"),
        F.col("rank").alias("line_order"), F.col("title").alias("label"),
        F.format_string("Score %s. %s", F.col("ranking_score").cast("string"), F.col("trace_text")).alias("text"))


def audit_report(parts: list[DataFrame]) -> DataFrame:
    """One text document per building, sections in report order.

    Lines per building are bounded by the fixed report layout, so gathering
    them per building is safe.
    """
    lines = parts[0].select(*REPORT_COLUMNS)
    for p in parts[1:]:
        lines = lines.unionByName(p.select(*REPORT_COLUMNS))
    disclaimer = parts[0].select("building_id").distinct().select(
        "building_id", F.inline(F.array(_line(8, "disclaimer", 1, "Disclaimer", F.lit(DISCLAIMER)))))
    lines = lines.unionByName(disclaimer)
    text = F.when(F.col("label").isNull() | (F.col("label") == ""), F.col("text")) \
        .otherwise(F.concat_ws(": ", F.col("label"), F.coalesce(F.col("text"), F.lit(""))))
    gathered = lines.groupBy("building_id").agg(
        F.array_sort(F.collect_list(F.struct("section_order", "line_order", text.alias("t")))).alias("_lines"),
        F.count(F.lit(1)).alias("line_count"))
    return gathered.select("building_id", "line_count",
                           F.array_join(F.transform("_lines", lambda x: x["t"]), "\n").alias("report_text"))
