"""Feature rows: fragments with weather, building facts, calendar flags and intensities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.config import MODEL_SPECS


def attach_building(attached: DataFrame, defaults: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Copy building facts onto weather-joined fragments; reject buildings without a positive area.

    Returns the feature base and the rejected buildings.  Fragments of buildings
    absent from the building table are left out.
    """
    facts = defaults.select("building_id", "building_name", "building_type", "address",
                            "floor_area_sqft", "year_built")
    positive = F.col("floor_area_sqft") > 0
    rows = attached.join(facts.where(positive), "building_id")
    rejected = (facts.where(~positive | F.col("floor_area_sqft").isNull())
                .join(attached.select("building_id").distinct(), "building_id", "left_semi")
                .select("building_id", F.lit("error").alias("level"), F.lit("invalid_floor_area").alias("code"),
                        F.format_string("floor_area_sqft must be positive, got %s",
                                        F.col("floor_area_sqft").cast("string")).alias("message")))
    return rows, rejected


def month_index(billing_month: Column) -> Column:
    return F.substring(billing_month, 6, 2).cast("int")


def season_flags(month: Column) -> list[Column]:
    """Calendar flags of a month number, in output order."""
    return [
        month.isin(12, 1, 2).alias("is_winter"),
        month.isin(3, 4, 5).alias("is_spring"),
        month.isin(6, 7, 8).alias("is_summer"),
        month.isin(9, 10, 11).alias("is_fall"),
        month.isin(11, 12, 1, 2, 3).alias("heating_season"),
        month.isin(5, 6, 7, 8, 9).alias("cooling_season"),
    ]


def intensity(utility: str, unit: str) -> Column:
    """Usage per square foot when the row is of this utility and unit, else 0."""
    match = (F.col("utility_type") == utility) & (F.col("usage_unit") == unit)
    return F.when(match, F.coalesce(F.col("usage"), F.lit(0.0)) / F.col("floor_area_sqft")).otherwise(F.lit(0.0))


def engineer_features(rows: DataFrame) -> DataFrame:
    """Add ``month_index``, season flags and both fuels' usage intensities."""
    m = month_index(F.col("billing_month"))
    return rows.select(
        "*", m.alias("month_index"), *season_flags(m),
        intensity("electricity", "kwh").alias("electric_kwh_per_sqft"),
        intensity("gas", "therms").alias("gas_therms_per_sqft"))


def _as_double(c: str) -> Column:
    col = F.col(c)
    return col.cast("double")


def model_inputs(features: DataFrame) -> DataFrame:
    """Training rows per (building, fuel): target ``y``, regressors ``x1..x5`` and driver ``w``.

    Both fuels share one layout, so a single grouped plan fits every model.
    Booleans become 1.0 or 0.0; missing weather stays null.
    """
    ut = F.col("utility_type")

    def pick(getter) -> Column:
        out = None
        for spec in MODEL_SPECS:
            value = getter(spec)
            out = F.when(ut == spec.utility_type, value) if out is None else out.when(ut == spec.utility_type, value)
        return out

    cols = [pick(lambda s, i=i: _as_double(s.features[i])).alias(f"x{i + 1}") for i in range(5)]
    return features.where(ut.isin(*[s.utility_type for s in MODEL_SPECS])).select(
        "building_id", "utility_type", "upload_id", "source_row", "billing_month", *cols,
        pick(lambda s: _as_double(s.weather_driver)).alias("w"),
        pick(lambda s: F.col(s.target)).alias("y"),
        "usage", "floor_area_sqft")
