"""Current audit settings: the latest submission per building, normalised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.config import DEFAULT_ELECTRICITY_FACTOR, DEFAULT_GAS_FACTOR, DEFAULT_PENALTY_RATE
from meterlens.functions.columns import strip_ws

SETTINGS_COLUMNS = [
    "use_building_address", "zip_code", "electricity_mtco2e_per_kwh", "gas_mtco2e_per_therm",
    "compliance_mode", "emissions_limit_mtco2e", "penalty_rate_usd_per_mtco2e",
]


def current_settings(settings: DataFrame) -> DataFrame:
    """Keep the latest submission per building (an upsert keyed by building) and fill defaults.

    ``max_by`` is an ordinary aggregate with a map-side partial step, so a
    building with many submissions never gathers them in one task.
    """
    latest = settings.groupBy("building_id").agg(
        F.max_by(F.struct("updated_at", *SETTINGS_COLUMNS), F.col("updated_at")).alias("s"))

    def s(name: str):
        return F.col(f"s.{name}")

    zip_code = strip_ws(s("zip_code"))
    mode = F.lower(s("compliance_mode"))
    return latest.select(
        "building_id",
        s("updated_at").alias("updated_at"),
        F.coalesce(s("use_building_address"), F.lit(False)).alias("use_building_address"),
        F.when(zip_code != "", zip_code).alias("zip_code"),
        F.coalesce(s("electricity_mtco2e_per_kwh"), F.lit(DEFAULT_ELECTRICITY_FACTOR)).alias("electricity_mtco2e_per_kwh"),
        F.coalesce(s("gas_mtco2e_per_therm"), F.lit(DEFAULT_GAS_FACTOR)).alias("gas_mtco2e_per_therm"),
        F.when(mode != "", mode).alias("compliance_mode"),
        s("emissions_limit_mtco2e").alias("emissions_limit_mtco2e"),
        F.coalesce(s("penalty_rate_usd_per_mtco2e"), F.lit(DEFAULT_PENALTY_RATE)).alias("penalty_rate_usd_per_mtco2e"),
    )
