"""Lasting changes of a building's usage against what was expected, by optimal segmentation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ["building_id", "utility_type"]
LEAST_MONTHS = 18
SHORTEST_RUN = 6
PENALTY = 3.0
EQUAL = 1e-9


def best_cuts(g: np.ndarray, shortest: int = SHORTEST_RUN, penalty: float = PENALTY) -> list[list[int]]:
    """Where to cut each row of ``g`` so that squared deviations from the runs' means, plus a price per cut, are least.

    Works backwards: the best cuts of all months from ``i`` on follow from those of later months.
    Totals that differ by less than ``EQUAL`` count as equal; then fewer cuts win, then the earlier one.
    """
    k, n = g.shape
    sums, squares = (np.concatenate([np.zeros((k, 1)), np.cumsum(x, axis=1)], axis=1) for x in (g, g * g))
    spread = lambda i, j: np.maximum(squares[:, j] - squares[:, i] - (sums[:, j] - sums[:, i]) ** 2 / (j - i), 0)
    price = penalty * np.log(n) * (np.diff(g, axis=1) ** 2).mean(axis=1) / 2
    cost, cuts, first = np.full((n + 1, k), np.inf), np.zeros((n + 1, k), int), np.full((n + 1, k), n)
    for i in range(n - shortest, -1, -1):
        cost[i] = spread(i, n)
        for j in range(i + shortest, n - shortest + 1):
            total, number = spread(i, j) + price + cost[j], cuts[j] + 1
            same = np.abs(total - cost[i]) <= EQUAL
            better = (total < cost[i] - EQUAL) | (same & (number < cuts[i]))  # later cuts are tried later, so the earlier one stays
            cost[i], cuts[i], first[i] = np.where(better, total, cost[i]), np.where(better, number, cuts[i]), np.where(better, j, first[i])
    found = []
    for row in range(k):
        at, own = first[0, row], []
        while at < n:
            own.append(int(at))
            at = first[at, row]
        found.append(own)
    return found


def _segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for _, same in pdf.groupby(pdf["months"].map(len)):
            gaps = np.array([[m["gap"] for m in months] for months in same["months"]])
            expected = np.array([[m["expected"] for m in months] for months in same["months"]])
            g = gaps / expected.mean(axis=1, keepdims=True)
            for building, fuel, months, values, cuts in zip(same["building_id"], same["utility_type"], same["months"], g, best_cuts(g)):
                levels = [part.mean() for part in np.split(values, cuts)]
                rows += [(building, fuel, months[c]["billing_month"], a, b, b - a) for c, a, b in zip(cuts, levels, levels[1:])]
        yield pd.DataFrame(rows, columns=[*GROUP, "change_month", "level_before", "level_after", "shift"])


def usage_change_points(expected: DataFrame, least_months: int = LEAST_MONTHS) -> DataFrame:
    """The months in which usage moved to a new level against expected usage, with the levels around them.

    A level is the mean gap between actual and expected usage, in units of the group's mean expected
    month.  A fragment repeated by its weather counts once, with its mean prediction.  All bills are
    summed to months first, so a group is as long as its history, however many bills it has.
    """
    once = expected.groupBy(*GROUP, "upload_id", "source_row", "billing_month").agg(F.first("usage").alias("usage"), F.avg("predicted_usage").alias("predicted"))
    monthly = once.groupBy(*GROUP, "billing_month").agg((F.sum("usage") - F.sum("predicted")).alias("gap"), F.sum("predicted").alias("expected"))
    months = monthly.where("gap IS NOT NULL").groupBy(*GROUP).agg(
        F.array_sort(F.collect_list(F.struct("billing_month", "gap", "expected"))).alias("months"), F.avg("expected").alias("mean"))
    return months.where((F.size("months") >= least_months) & (F.col("mean") > 0)).select(*GROUP, "months").mapInPandas(
        _segment, "building_id long, utility_type string, change_month string, level_before double, level_after double, shift double")
