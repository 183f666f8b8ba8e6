"""Each building's own balance point: the outdoor temperature from which it needs cooling or heating.

Usage per day is fitted as baseload + slope * degrees beyond a base temperature, for every whole
base of a range.  The months' sums are kept per degree of temperature.  From the outermost
degree inwards each further base adds one degree to all months beyond it, so the sums of all
bases follow from the same table, by additions of like sign only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["building_id", "utility_type"]
BASES = (40, 80)  # °F, both included
USUAL_BASE = 65
LEAST_MONTHS = 18
EQUAL = 1e-9  # errors that differ by less than this share of the total count as equal
_SUMS = ["n", "f", "ff", "fy"]
_RESULT = ("building_id long, utility_type string, months long, base_temp int, baseload double, slope double, r_squared double, r_squared_65 double")


def _fit(lo: int, hi: int):
    bases = np.arange(lo, hi + 1)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if not len(pdf):
                continue
            k, m = len(pdf), len(bases)
            row = np.repeat(np.arange(k), pdf["cells"].map(len))
            cells = [c for cs in pdf["cells"] for c in cs]
            at = np.array([c["cell"] for c in cells], int)
            by = {}
            for name in (*_SUMS, "y"):
                by[name] = np.zeros((k, m))
                by[name][row, at] = [c[name] for c in cells]
            # Months beyond each base: their number, and sums of degrees, squares, usage and products.
            n = f = ff = y = fy = np.zeros(k)
            degrees, squares, products = (np.zeros((k, m)) for _ in range(3))
            for i in range(m - 1, -1, -1):
                ff, fy, f = ff + 2 * f + n + by["ff"][:, i], fy + y + by["fy"][:, i], f + n + by["f"][:, i]
                n, y = n + by["n"][:, i], y + by["y"][:, i]
                degrees[:, i], squares[:, i], products[:, i] = f, ff, fy
            months, total = pdf["months"].to_numpy(float)[:, None], pdf["total"].to_numpy()[:, None]
            spread = squares - degrees**2 / months
            usable = (spread > 1e-12 * squares) & (products > 0)
            slope = np.where(usable, products / np.where(usable, spread, 1), 0)
            share = np.where(total > 0, slope * products / np.where(total > 0, total, 1), 0)  # of the total that a base explains
            # Electricity is counted from the lowest base, gas from the highest.
            base = np.where(pdf["utility_type"].to_numpy()[:, None] == "gas", bases[::-1], bases)
            good = share >= share.max(axis=1, keepdims=True) - EQUAL
            best = np.where(good, np.abs(base - USUAL_BASE) * 1000 + base, 10**9).argmin(axis=1)
            pick, usual = np.arange(k), (base == USUAL_BASE).argmax(axis=1)
            yield pd.DataFrame({
                "building_id": pdf["building_id"], "utility_type": pdf["utility_type"], "months": pdf["months"], "base_temp": base[pick, best],
                "baseload": pdf["mean"] - slope[pick, best] * degrees[pick, best] / months[:, 0], "slope": slope[pick, best],
                "r_squared": share[pick, best], "r_squared_65": share[pick, usual]})

    return fit


def monthly_means(weather: DataFrame) -> DataFrame:
    """Mean known temperature per location and month."""
    return weather.where("avg_temp IS NOT NULL").groupBy("location_id", "billing_month").agg(F.avg("avg_temp").alias("t"))


def balance_point_models(months: DataFrame, buildings: DataFrame, weather: DataFrame,
                         bases: tuple[int, int] = BASES, least_months: int = LEAST_MONTHS) -> DataFrame:
    """Per building and fuel with enough months: the base temperature that explains its usage best.

    ``months`` has ``usage`` and ``days_covered`` per building, fuel and month; months without a
    temperature are left out.  The slope is at least 0.  Among equally good bases the one nearest
    to 65 °F wins, then the lower.  ``bases`` must include 65.
    """
    lo, hi = bases
    rows = (months.join(buildings.select("building_id", "location_id"), "building_id").join(monthly_means(weather), ["location_id", "billing_month"])
            .select(*GROUP, "t", (F.col("usage") / F.col("days_covered")).alias("y")).where("y IS NOT NULL"))
    group = Window.partitionBy(*GROUP)  # one row per calendar month
    same = F.min("y").over(group) == F.max("y").over(group)
    rows = rows.select(*GROUP, "t", F.avg("y").over(group).alias("mean"), F.when(same, 0.0).otherwise(F.col("y") - F.avg("y").over(group)).alias("y"))
    beyond = F.when(F.col("utility_type") == "gas", hi - F.col("t")).otherwise(F.col("t") - lo)
    cell = F.least(F.floor(beyond), F.lit(hi - lo)).cast("int")
    rows = rows.withColumn("cell", cell).withColumn("part", beyond - F.col("cell"))
    y, part = F.col("y"), F.col("part")
    cells = rows.groupBy(*GROUP, "mean", "cell").agg(
        F.count(F.lit(1)).alias("n"), F.sum(part).alias("f"), F.sum(part * part).alias("ff"), F.sum(part * y).alias("fy"), F.sum(y).alias("y"), F.sum(y * y).alias("yy"))
    inside = F.when(F.col("cell") >= 0, F.struct("cell", F.col("n").cast("double").alias("n"), "f", "ff", "fy", "y"))
    groups = cells.groupBy(*GROUP, "mean").agg(F.sum("n").alias("months"), F.sum("yy").alias("total"), F.collect_list(inside).alias("cells"))
    return groups.where(F.col("months") >= least_months).mapInPandas(_fit(lo, hi), _RESULT)
