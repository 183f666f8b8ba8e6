"""Change points against an exhaustive search of all ways to cut short series."""

import random

import numpy as np
import pytest

from meterlens.operators.change_points import best_cuts, usage_change_points


def all_cuts(n, shortest, start=0):
    yield []
    for c in range(start + shortest, n - shortest + 1):
        yield from ([c, *rest] for rest in all_cuts(n, shortest, c))


def exhaustive(g, shortest):
    price = 3 * np.log(len(g)) * (np.diff(g) ** 2).mean() / 2
    totals = {tuple(cuts): sum(((p - p.mean()) ** 2).sum() for p in np.split(g, cuts)) + price * len(cuts) for cuts in all_cuts(len(g), shortest)}
    least = min(totals.values())
    return list(min((c for c, t in totals.items() if t <= least + 1e-9), key=lambda c: (len(c), c)))


def test_cuts_equal_exhaustive_search():
    rng = np.random.default_rng(3)
    g = np.repeat(rng.integers(0, 3, (200, 5)), 4, axis=1) * 0.2 + rng.normal(0, 0.05, (200, 20)) * rng.integers(0, 2, (200, 1))
    for shortest in (3, 6):
        expected = [exhaustive(row, shortest) for row in g]
        assert best_cuts(g, shortest) == expected and len({len(c) for c in expected}) > 2


def test_months_are_summed_before_cutting(spark):
    months = [f"{y}-{m:02d}" for y in (2022, 2023) for m in range(1, 13)]
    noise = random.Random(1)
    rows = []
    for i, m in enumerate(months):  # made-up usage: 30 % above expected from the second year on, in two bills a month
        for line, part in ((1, 0.4), (2, 0.6)):
            usage = part * (100 if i < 12 else 130) + noise.uniform(-1, 1)
            rows += [(7, "gas", line, i, m, usage, part * 100 + d) for d in (-1.0, 1.0)]  # repeated by its weather
    rows += [(8, "gas", 1, i, m, 5.0, 5.0) for i, m in enumerate(months[:17])] + [(9, "gas", 1, i, m, 5.0, 0.0) for i, m in enumerate(months)] + [(10, "gas", 1, i, m, 5.0, None) for i, m in enumerate(months)]
    schema = "building_id long, utility_type string, upload_id long, source_row int, billing_month string, usage double, predicted_usage double"
    found = usage_change_points(spark.createDataFrame(rows, schema)).collect()
    assert [(r.building_id, r.change_month) for r in found] == [(7, "2023-01")]
    assert found[0].shift == pytest.approx(0.3, abs=0.02) and found[0].level_before == pytest.approx(0, abs=0.02)
