"""Portfolio views: monthly consolidation, benchmarks and roll-ups across buildings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.config import KBTU_PER_KWH, KBTU_PER_THERM
from meterlens.functions.columns import exact_sum, round_half_even


def consolidate_months(fragments: DataFrame) -> DataFrame:
    """One row per building, fuel and calendar month; exact decimal sums, so order never matters."""
    return fragments.groupBy("building_id", "utility_type", "billing_month").agg(
        F.count(F.lit(1)).alias("fragment_count"),
        F.sum("days").cast("long").alias("days_covered"),
        round_half_even(exact_sum(F.col("usage")), 6).alias("usage"),
        round_half_even(exact_sum(F.col("cost")), 6).alias("cost"))


def consolidated_fragments(fragments: DataFrame) -> DataFrame:
    """Fragments summed per building, fuel and month, in the fragment layout (no upload or line)."""
    return fragments.groupBy("building_id", "utility_type", "usage_unit", "billing_month").agg(
        F.min("billing_start").alias("billing_start"), F.max("billing_end").alias("billing_end"),
        round_half_even(exact_sum(F.col("usage")), 6).alias("usage"),
        round_half_even(exact_sum(F.col("cost")), 6).alias("cost"),
        F.sum("days").cast("int").alias("days")).select(
        "building_id", F.lit(None).cast("long").alias("upload_id"), F.lit(None).cast("int").alias("source_row"),
        "billing_month", "billing_start", "billing_end", "utility_type", "usage", "usage_unit", "cost", "days")


def upload_error_summary(messages: DataFrame) -> DataFrame:
    """Error counts by code and column with distinct affected uploads and buildings."""
    return (messages.where(F.col("level") == "error")
            .groupBy("code", "column_name").agg(
                F.count(F.lit(1)).alias("messages"),
                F.count_distinct("upload_id").alias("uploads"),
                F.count_distinct("building_id").alias("buildings")))


def intensity_percentiles(emitted: DataFrame, defaults: DataFrame,
                          quantiles: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9),
                          accuracy: int = 10000) -> DataFrame:
    """Site energy intensity (kBtu per sq ft) percentiles per building type.

    ``percentile_approx`` keeps a bounded sketch per group, so a building type
    with millions of buildings never gathers its values in one place; its rank
    error is at most ``1 / accuracy`` of the group size.
    """
    area = F.col("floor_area_sqft")
    eui = (F.col("electricity_kwh") * KBTU_PER_KWH + F.col("gas_therms") * KBTU_PER_THERM) / area
    rows = (emitted.join(defaults.where(area > 0).select("building_id", "building_type", "floor_area_sqft"),
                         "building_id")
            .select("building_type", eui.alias("eui")))
    agg = rows.groupBy("building_type").agg(
        F.count(F.lit(1)).alias("building_count"),
        F.percentile_approx("eui", list(quantiles), accuracy).alias("_p"))
    names = ["p10", "p25", "p50", "p75", "p90"]
    return agg.select("building_type", "building_count", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def findings_summary(findings: DataFrame, expected: DataFrame) -> DataFrame:
    """Buildings hit per finding code, by severity, and their share of audited buildings."""
    audited = (expected.select("building_id").distinct()
               .agg(F.count(F.lit(1)).alias("_audited")).withColumn("_k", F.lit(1)))
    per_code = findings.groupBy("code").agg(
        F.count_distinct("building_id").alias("buildings"),
        F.count_if(F.col("severity") == "high").alias("high"),
        F.count_if(F.col("severity") == "medium").alias("medium"),
        F.count_if(F.col("severity") == "low").alias("low"))
    # ``audited`` is a one-row aggregate, joined on a constant key.
    return (per_code.withColumn("_k", F.lit(1)).join(F.broadcast(audited), "_k")
            .select("code", "buildings", "high", "medium", "low",
                    (F.col("buildings") / F.col("_audited")).alias("share")))


def action_rollup(ranked: DataFrame, templates: DataFrame) -> DataFrame:
    """Buildings per recommended action, top-rank count, mean score and savings ranges."""
    per_action = ranked.groupBy("recommendation_code").agg(
        F.count(F.lit(1)).alias("buildings"),
        F.count_if(F.col("rank") == 1).alias("top_rank_count"),
        F.avg("ranking_score").alias("mean_score"))
    bounds = templates.select("recommendation_code", "usd_low", "usd_high").dropDuplicates(["recommendation_code"])
    return (per_action.join(bounds, "recommendation_code", "left")
            .select("recommendation_code", "buildings", "top_rank_count", "mean_score",
                    (F.col("buildings") * F.col("usd_low")).alias("usd_low"),
                    (F.col("buildings") * F.col("usd_high")).alias("usd_high")))


def monthly_load(fragments: DataFrame) -> DataFrame:
    """Portfolio energy per calendar month: exact totals per fuel and the buildings billed."""
    elec = (F.col("utility_type") == "electricity") & (F.col("usage_unit") == "kwh")
    gas = (F.col("utility_type") == "gas") & (F.col("usage_unit") == "therms")
    return fragments.groupBy("billing_month").agg(
        round_half_even(F.coalesce(exact_sum(F.when(elec, F.col("usage"))), F.lit(0.0)), 6).alias("electricity_kwh"),
        round_half_even(F.coalesce(exact_sum(F.when(gas, F.col("usage"))), F.lit(0.0)), 6).alias("gas_therms"),
        F.count_distinct("building_id").alias("buildings"))
