"""Building facts: defaults, plausibility warnings and the weather lookup text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.config import BUILDING_DEFAULTS


def building_defaults(buildings: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Null, empty or zero building facts take the audit's defaults; other values stay as given."""
    d = {**BUILDING_DEFAULTS, **(defaults or {})}

    def text(c: str):
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(d[c])).otherwise(F.col(c)).alias(c)

    def number(c: str, cast: str):
        return F.when(F.col(c).isNull() | (F.col(c) == 0), F.lit(d[c]).cast(cast)).otherwise(F.col(c)).alias(c)

    return buildings.select(
        "building_id", text("building_name"), text("building_type"), text("address"),
        number("floor_area_sqft", "double"), number("year_built", "int"), "location_id")


def _warning(name: str, value):
    return F.struct(F.lit(name).alias("check_name"), value.alias("checked_value"))


def building_checks(defaults: DataFrame, settings: DataFrame) -> DataFrame:
    """Warnings for implausible building facts and settings, one row per failed check."""
    joined = defaults.join(settings, "building_id", "left")
    has_settings = F.col("updated_at").isNotNull()
    zip_code = F.col("zip_code")
    factors_bad = (F.col("electricity_mtco2e_per_kwh") < 0) | (F.col("gas_mtco2e_per_therm") < 0)
    checks = F.array(
        F.when(has_settings & ~F.col("use_building_address") & zip_code.isNotNull()
               & ~zip_code.rlike(r"^\d{5}(-\d{4})?$"),
               _warning("zip_code_format", zip_code)),
        F.when(F.col("floor_area_sqft") < 1,
               _warning("floor_area_range", F.col("floor_area_sqft").cast("string"))),
        F.when((F.col("year_built") < 1800) | (F.col("year_built") > 2100),
               _warning("year_built_range", F.col("year_built").cast("string"))),
        F.when(has_settings & F.coalesce(factors_bad, F.lit(False)),
               _warning("emission_factor_range",
                        F.concat_ws(", ", F.col("electricity_mtco2e_per_kwh").cast("string"),
                                    F.col("gas_mtco2e_per_therm").cast("string")))),
        F.when(has_settings & F.col("emissions_limit_mtco2e").isNotNull() & (F.col("emissions_limit_mtco2e") < 0),
               _warning("emissions_limit_range", F.col("emissions_limit_mtco2e").cast("string"))),
    )
    return (joined.select("building_id", F.inline(F.array_compact(checks)))
            .select("building_id", "check_name", F.lit("warning").alias("level"), "checked_value"))


def location_query(defaults: DataFrame, settings: DataFrame) -> DataFrame:
    """The text each building's weather is looked up by: its address or its ZIP code."""
    joined = defaults.select("building_id", "address").join(
        settings.select("building_id", "use_building_address", "zip_code"), "building_id", "left")
    query = (F.when(F.coalesce(F.col("use_building_address"), F.lit(False)), F.col("address"))
             .otherwise(F.coalesce(F.col("zip_code"), F.col("address"))))
    return joined.select("building_id", query.alias("location_query"))
