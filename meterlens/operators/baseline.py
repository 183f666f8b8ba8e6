"""Expected-usage baselines: one model per building and fuel.

A group with fewer than ``min_training_rows`` rows gets the weather-scaled
heuristic; the others get ordinary least squares on five regressors with an
intercept, after filling nulls with the group's training medians.

MLlib fits one model per job, which does not suit hundreds of thousands of
small groups.  Instead the JVM aggregates sufficient statistics per group
(counts, means, medians and population covariances, all with map-side
partial aggregation so a huge building never lands in one task), and a
vectorised pandas function solves the 5x5 normal equations of every group in
an Arrow batch with a pseudo-inverse.  The pseudo-inverse gives the
minimum-norm solution on centred regressors, so constant or collinear
regressors are handled, and the intercept comes from the means.  Only the
per-group statistics cross into Python: one row per model.

The fitted state is the ``models`` table, so stored models can score other
months.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.config import MODEL_SPECS, BaselineSettings
from meterlens.functions.columns import round_half_even

GROUP = ["building_id", "utility_type"]
XS = [f"x{i}" for i in range(1, 6)]
MS = [f"m{i}" for i in range(1, 6)]
BS = [f"b{i}" for i in range(1, 6)]
PAIRS = [(i, j) for i in range(1, 6) for j in range(i, 6)]

REGRESSION = "linear_regression"
HEURISTIC = "weather_normalized_heuristic"

MODEL_COLUMNS = ["building_id", "utility_type", "n_rows", "model_type", "training_mode", "confidence",
                 "avg_weather", "avg_intensity", *MS, "intercept", *BS]


def _selection(n: Column, settings: BaselineSettings) -> list[Column]:
    heuristic = n < settings.min_training_rows
    n_d = n.cast("double")
    confidence = F.when(heuristic, F.least(F.lit(0.6), F.lit(0.2) + F.lit(0.04) * n_d)) \
        .otherwise(F.least(F.lit(0.9), F.lit(0.45) + F.lit(0.03) * n_d))
    return [
        F.when(heuristic, HEURISTIC).otherwise(REGRESSION).alias("model_type"),
        F.when(heuristic, "heuristic_fallback").otherwise("regression").alias("training_mode"),
        round_half_even(confidence, 3).alias("confidence"),
    ]


def group_stats(inputs: DataFrame, settings: BaselineSettings = BaselineSettings()) -> DataFrame:
    """Per group: row count, model choice, heuristic means and training medians."""
    stats = inputs.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.coalesce(F.col("w"), F.lit(0.0))).alias("_mean_w"),
        F.avg("y").alias("_mean_y"),
        *[F.median(x).alias(m) for x, m in zip(XS, MS)])
    return stats.select(
        *GROUP, "n_rows", *_selection(F.col("n_rows"), settings),
        F.greatest(F.col("_mean_w"), F.lit(0.0)).alias("avg_weather"),
        F.greatest(F.col("_mean_y"), F.lit(0.0)).alias("avg_intensity"),
        *MS)


def select_model(stats: DataFrame) -> DataFrame:
    return stats.select(*GROUP, "n_rows", "model_type", "training_mode", "confidence")


def fit_heuristic(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("model_type") == HEURISTIC).select(*GROUP, "avg_weather", "avg_intensity")


def impute_medians(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("model_type") == REGRESSION).select(*GROUP, *MS)


def filled_regressors(prefix: str = "") -> list[Column]:
    """``x1..x5`` with nulls replaced by the group's training median, or 0 without one."""
    return [F.coalesce(F.col(x), F.col(f"{prefix}{m}"), F.lit(0.0)).alias(x) for x, m in zip(XS, MS)]


def _moment_aggregates() -> list[Column]:
    aggs = [F.avg(x).alias(f"mean_{x}") for x in XS] + [F.avg("y").alias("mean_y")]
    aggs += [F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in PAIRS]
    aggs += [F.covar_pop(x, "y").alias(f"c{x[1]}y") for x in XS]
    return aggs


_SOLUTION = T.StructType([
    T.StructField("building_id", T.LongType()),
    T.StructField("utility_type", T.StringType()),
    T.StructField("intercept", T.DoubleType()),
    *[T.StructField(b, T.DoubleType()) for b in BS],
])


def _solver(rcond: float):
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            k = len(pdf)
            if k == 0:
                continue
            cov = np.empty((k, 5, 5))
            for i, j in PAIRS:
                v = pdf[f"c{i}{j}"].to_numpy(dtype=float)
                cov[:, i - 1, j - 1] = v
                cov[:, j - 1, i - 1] = v
            cy = np.stack([pdf[f"c{i}y"].to_numpy(dtype=float) for i in range(1, 6)], axis=1)
            # A group with an unusable value gets no coefficients; the others are solved as usual.
            sound = np.isfinite(cov).all(axis=(1, 2)) & np.isfinite(cy).all(axis=1)
            beta = np.full((k, 5), np.nan)
            beta[sound] = np.einsum("kij,kj->ki", np.linalg.pinv(cov[sound], rcond=rcond, hermitian=True), cy[sound])
            means = np.stack([pdf[f"mean_x{i}"].to_numpy(dtype=float) for i in range(1, 6)], axis=1)
            intercept = pdf["mean_y"].to_numpy(dtype=float) - (beta * means).sum(axis=1)
            out = pd.DataFrame({"building_id": pdf["building_id"], "utility_type": pdf["utility_type"],
                                "intercept": intercept})
            for i, b in enumerate(BS):
                out[b] = beta[:, i]
            yield out
    return solve


def regression_coefficients(inputs: DataFrame, stats: DataFrame,
                            settings: BaselineSettings = BaselineSettings()) -> DataFrame:
    """Least-squares intercept and coefficients of every regression group."""
    medians = impute_medians(stats)
    filled = inputs.join(medians, GROUP).select(*GROUP, *filled_regressors(), "y")
    moments = filled.groupBy(*GROUP).agg(*_moment_aggregates())
    return moments.mapInPandas(_solver(settings.rcond), _SOLUTION)


def fit_models(inputs: DataFrame, settings: BaselineSettings = BaselineSettings(),
               stats: DataFrame | None = None) -> DataFrame:
    """The models table: one row per (building, fuel) with everything needed to score rows."""
    stats = group_stats(inputs, settings) if stats is None else stats
    coefficients = regression_coefficients(inputs, stats, settings)
    return stats.join(coefficients, GROUP, "left").select(*MODEL_COLUMNS)


def model_value(prefix: str = "") -> Column:
    """Unfloored model intensity of a row joined to its model's columns."""
    xs = filled_regressors(prefix)
    regression = F.col(f"{prefix}intercept")
    for x, b in zip(xs, BS):
        regression = regression + F.col(f"{prefix}{b}") * x
    heuristic = (F.col(f"{prefix}avg_intensity") * (F.lit(1.0) + F.coalesce(F.col("w"), F.lit(0.0)))
                 / (F.lit(1.0) + F.col(f"{prefix}avg_weather")))
    return F.when(F.col(f"{prefix}model_type") == REGRESSION, regression).otherwise(heuristic)


def score(inputs: DataFrame, models: DataFrame) -> DataFrame:
    """Score model-input rows with stored models: unfloored value, floored intensity and usage."""
    scored = inputs.join(models.select(*[F.col(c).alias(f"_m_{c}") if c not in GROUP else F.col(c)
                                         for c in MODEL_COLUMNS]), GROUP)
    value = model_value("_m_")
    return scored.select(
        *inputs.columns, F.col("_m_model_type").alias("model_type"),
        value.alias("model_intensity"),
        F.greatest(value, F.lit(0.0)).alias("predicted_intensity")
    ).withColumn("predicted_usage", F.col("predicted_intensity") * F.col("floor_area_sqft"))


def _spec_rows() -> Column:
    return F.array(*[
        F.struct(F.lit(s.utility_type).alias("utility_type"), F.lit(", ".join(s.features)).alias("features"),
                 F.lit(s.target).alias("target"), F.lit(s.weather_driver).alias("weather_driver"),
                 F.lit(s.fallback_formula).alias("fallback_formula"))
        for s in MODEL_SPECS])


def model_details(feature_buildings: DataFrame, selection: DataFrame) -> DataFrame:
    """Both fuels' model descriptions per building, with the chosen model when one exists."""
    return (feature_buildings.select("building_id").distinct()
            .select("building_id", F.inline(_spec_rows()))
            .join(selection.select(*GROUP, "model_type", "training_mode", "confidence"), GROUP, "left")
            .select("building_id", "utility_type", "features", "target", "weather_driver", "fallback_formula",
                    "model_type", "training_mode", "confidence"))
