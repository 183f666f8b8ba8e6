"""Carbon emissions and compliance with an emissions limit.

Energy totals are summed as DECIMAL(38, 6): fragments carry six decimals, so
the decimal sum is exact and does not depend on how rows are partitioned or
ordered.  Emission factors come from each building's current settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.config import DEFAULT_ELECTRICITY_FACTOR, DEFAULT_GAS_FACTOR, DEFAULT_PENALTY_RATE
from meterlens.functions.columns import exact_sum, round_half_even

EMISSION_COLUMNS = ["building_id", "electricity_kwh", "gas_therms", "electricity_mtco2e", "gas_mtco2e",
                    "annual_emissions_mtco2e", "electricity_mtco2e_per_kwh", "gas_mtco2e_per_therm"]
COMPLIANCE_COLUMNS = ["building_id", "mode", "annual_emissions_mtco2e", "emissions_limit_mtco2e",
                      "excess_emissions_mtco2e", "penalty_estimate_usd", "compliant"]


def _energy_sums(fragments: DataFrame, keys: list[str]) -> DataFrame:
    def total(utility: str, unit: str) -> Column:
        match = (F.lower(F.col("utility_type")) == utility) & (F.lower(F.col("usage_unit")) == unit)
        return F.coalesce(exact_sum(F.when(match, F.col("usage"))), F.lit(0.0))

    return fragments.groupBy(*keys).agg(total("electricity", "kwh").alias("electricity_kwh"),
                                        total("gas", "therms").alias("gas_therms"))


def _with_emissions(sums: DataFrame, settings: DataFrame, keys: list[str]) -> DataFrame:
    factors = settings.select("building_id", "electricity_mtco2e_per_kwh", "gas_mtco2e_per_therm")
    joined = sums.join(factors, "building_id", "left")
    ef = F.coalesce(F.col("electricity_mtco2e_per_kwh"), F.lit(DEFAULT_ELECTRICITY_FACTOR))
    gf = F.coalesce(F.col("gas_mtco2e_per_therm"), F.lit(DEFAULT_GAS_FACTOR))
    e = F.col("electricity_kwh") * ef
    g = F.col("gas_therms") * gf
    return joined.select(
        *keys,
        round_half_even("electricity_kwh", 6).alias("electricity_kwh"),
        round_half_even("gas_therms", 6).alias("gas_therms"),
        round_half_even(e, 6).alias("electricity_mtco2e"),
        round_half_even(g, 6).alias("gas_mtco2e"),
        round_half_even(e + g, 6).alias("annual_emissions_mtco2e"),
        ef.alias("electricity_mtco2e_per_kwh"), gf.alias("gas_mtco2e_per_therm"))


def emissions(fragments: DataFrame, settings: DataFrame) -> DataFrame:
    """Energy and emissions per building over its whole billing history."""
    return _with_emissions(_energy_sums(fragments, ["building_id"]), settings, ["building_id"])


def emissions_by_year(fragments: DataFrame, settings: DataFrame) -> DataFrame:
    """Energy, emissions and compliance per building and calendar year."""
    yearly = fragments.withColumn("year", F.substring("billing_month", 1, 4).cast("int"))
    per_year = _with_emissions(_energy_sums(yearly, ["building_id", "year"]), settings, ["building_id", "year"])
    limits = settings.select("building_id", "emissions_limit_mtco2e")
    over = F.col("annual_emissions_mtco2e") - F.col("emissions_limit_mtco2e")
    excess = F.when(over.isNotNull(), F.greatest(over, F.lit(0.0)))
    return (per_year.join(limits, "building_id", "left")
            .select("building_id", "year", "electricity_kwh", "gas_therms", "annual_emissions_mtco2e",
                    round_half_even(excess, 6).alias("excess_emissions_mtco2e"),
                    (excess == 0).alias("compliant")))


def _compliance(emitted: DataFrame, settings: DataFrame, mode: str, priced: bool) -> DataFrame:
    limits = settings.where(F.col("emissions_limit_mtco2e").isNotNull()).select(
        "building_id", "emissions_limit_mtco2e",
        F.coalesce(F.col("penalty_rate_usd_per_mtco2e"), F.lit(DEFAULT_PENALTY_RATE)).alias("_rate"))
    joined = emitted.select("building_id", "annual_emissions_mtco2e").join(limits, "building_id")
    excess = F.greatest(F.col("annual_emissions_mtco2e") - F.col("emissions_limit_mtco2e"), F.lit(0.0))
    penalty = round_half_even(excess * F.col("_rate"), 2) if priced else F.lit(0.0)
    return joined.select(
        "building_id", F.lit(mode).alias("mode"),
        round_half_even("annual_emissions_mtco2e", 6).alias("annual_emissions_mtco2e"),
        round_half_even("emissions_limit_mtco2e", 6).alias("emissions_limit_mtco2e"),
        round_half_even(excess, 6).alias("excess_emissions_mtco2e"),
        penalty.alias("penalty_estimate_usd"),
        (excess == 0).alias("compliant"))


def generic_compliance(emitted: DataFrame, settings: DataFrame) -> DataFrame:
    """Emissions against the limit, without a penalty."""
    return _compliance(emitted, settings, "generic", priced=False)


def ll97_compliance(emitted: DataFrame, settings: DataFrame) -> DataFrame:
    """Emissions against the limit with the excess priced at the penalty rate."""
    return _compliance(emitted, settings, "nyc_ll97", priced=True)


def evaluate_compliance(emitted: DataFrame, settings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each building's chosen mode applied; unknown modes and missing limits go to the error output.

    Mode ``none`` and buildings without settings give no row.
    """
    modes = emitted.select("building_id").join(
        settings.select("building_id", "compliance_mode", "emissions_limit_mtco2e"), "building_id")
    mode = F.col("compliance_mode")
    known = mode.isin("generic", "nyc ll97")
    bad = modes.where(~F.coalesce(mode.isin("none", "generic", "nyc ll97"), F.lit(False))
                      | (known & F.col("emissions_limit_mtco2e").isNull()))
    errors = bad.select("building_id", F.col("compliance_mode").alias("mode"), F.lit("error").alias("level"),
                        F.when(F.coalesce(known, F.lit(False)), "missing_emissions_limit")
                        .otherwise("unknown_compliance_mode").alias("code"))
    generic_ids = modes.where(mode == "generic").select("building_id")
    ll97_ids = modes.where(mode == "nyc ll97").select("building_id")
    result = (generic_compliance(emitted, settings).join(generic_ids, "building_id", "left_semi")
              .unionByName(ll97_compliance(emitted, settings).join(ll97_ids, "building_id", "left_semi")))
    return result, errors


def emissions_screen(emitted: DataFrame, settings: DataFrame) -> DataFrame:
    """Buildings whose emissions exceed a non-negative limit, with the LL97-rate penalty."""
    limits = settings.where(F.col("emissions_limit_mtco2e") >= 0).select(
        "building_id", "emissions_limit_mtco2e",
        F.coalesce(F.col("penalty_rate_usd_per_mtco2e"), F.lit(DEFAULT_PENALTY_RATE)).alias("_rate"))
    excess = F.greatest(F.col("annual_emissions_mtco2e") - F.col("emissions_limit_mtco2e"), F.lit(0.0))
    return (emitted.select("building_id", "annual_emissions_mtco2e").join(limits, "building_id")
            .where(excess > 0)
            .select("building_id", "annual_emissions_mtco2e", "emissions_limit_mtco2e",
                    round_half_even(excess, 6).alias("excess_emissions_mtco2e"),
                    round_half_even(excess * F.col("_rate"), 2).alias("penalty_estimate_usd")))


def compliance_plan(fragments: DataFrame, settings: DataFrame, actions: DataFrame) -> DataFrame:
    """Whether its recommended actions bring a building back under its limit, how many it takes, and the penalty they avoid.

    Judged on each building's latest calendar year with bills in all twelve months; buildings within their limit
    give no row.  ``actions`` has ``rank``, ``carbon_low`` and ``carbon_high`` per building and action.
    """
    year = F.substring("billing_month", 1, 4).cast("int")
    full = (fragments.groupBy("building_id", year.alias("year")).agg(F.count_distinct("billing_month").alias("months"))
            .where("months = 12").groupBy("building_id").agg(F.max("year").alias("year")))
    limits = settings.where("emissions_limit_mtco2e >= 0").select("building_id", F.col("penalty_rate_usd_per_mtco2e").alias("_rate"))
    over = (emissions_by_year(fragments, settings).where("excess_emissions_mtco2e > 0").join(full, ["building_id", "year"])
            .join(limits, "building_id").select("building_id", "year", "excess_emissions_mtco2e", "_rate"))
    by_rank = Window.partitionBy("building_id").orderBy("rank")  # a building has few actions
    so_far = F.sum(F.col("carbon_low").cast("decimal(38,6)")).over(by_rank).cast("double")
    steps = actions.select("building_id", "rank", "carbon_low", "carbon_high").withColumn("_so_far", so_far)
    excess = F.col("excess_emissions_mtco2e")
    low, high = (F.coalesce(exact_sum(F.col(c)), F.lit(0.0)) for c in ("carbon_low", "carbon_high"))
    plans = over.join(steps, "building_id", "left").groupBy(*over.columns).agg(
        low.alias("reduction_low"), high.alias("reduction_high"), F.min(F.when(F.col("_so_far") >= excess, F.col("rank"))).alias("_needed"))
    reached = F.col("reduction_low") >= excess
    return plans.select(
        "building_id", "year", "excess_emissions_mtco2e", "reduction_low", "reduction_high",
        F.when(reached, "reached").when(F.col("reduction_high") >= excess, "possible").otherwise("not_reached").alias("outcome"),
        F.when(reached, F.col("_needed")).cast("long").alias("actions_needed"),
        round_half_even(excess * F.col("_rate"), 2).alias("penalty_usd"),
        round_half_even(F.least(excess, "reduction_low") * F.col("_rate"), 2).alias("avoided_usd"))
