"""Balance points against a plain search over all base temperatures."""

import random

import numpy as np
import pytest

from meterlens.operators.balance_points import balance_point_models


def plain_search(fuel, ts, ys):
    t, y = np.array(ts), np.array(ys)
    total = ((y - y.mean()) ** 2).sum()
    fits = {}
    for base in range(40, 81):
        d = np.maximum(base - t if fuel == "gas" else t - base, 0)
        spread = ((d - d.mean()) ** 2).sum()
        slope = max(((d - d.mean()) * (y - y.mean())).sum() / spread, 0) if spread > 1e-9 else 0
        fits[base] = ((y - y.mean() - slope * (d - d.mean())) ** 2).sum(), y.mean() - slope * d.mean(), slope
    least = min(f[0] for f in fits.values())
    base = min((b for b, f in fits.items() if f[0] <= least + 1e-9 * total), key=lambda b: (abs(b - 65), b))
    return len(ts), base, *fits[base][1:], 1 - fits[base][0] / total, 1 - fits[65][0] / total


def test_models_equal_plain_search(spark):
    rng = random.Random(5)
    months = [f"{y}-{m:02d}" for y in (2022, 2023, 2024) for m in range(1, 13)]
    weather, used, expected = [], [], {}
    for b in range(60):
        temps = {m: rng.choice([rng.uniform(10, 100), float(rng.randrange(35, 85))]) for m in months}
        weather += [(b, m, t) for m, t in temps.items()] + [(b, months[0], temps[months[0]]), (b, months[1], None)]
        for fuel in ("electricity", "gas"):
            known = rng.sample(months, rng.choice([17, 18, 25, 36]))
            true, slope = rng.randrange(38, 83), rng.choice([-1.0, 0.3, 2.0])
            y = {m: 20 + slope * max((true - temps[m]) * (1 if fuel == "gas" else -1), 0) + rng.gauss(0, 0.5) for m in known}
            used += [(b, fuel, m, y[m] * 30, 30) for m in known] + [(b, fuel, "2025-01", 5.0, 31)]
            if len(known) >= 18:
                expected[b, fuel] = plain_search(fuel, [temps[m] for m in known], [y[m] for m in known])
    used += [(99, "gas", m, 60.0, 30) for m in months]  # always the same usage, at the first building's location
    buildings = spark.createDataFrame([(b, b) for b in range(60)] + [(99, 0), (100, None)], "building_id long, location_id long")
    found = balance_point_models(spark.createDataFrame(used, "building_id long, utility_type string, billing_month string, usage double, days_covered long"), buildings,
                                 spark.createDataFrame(weather, "location_id long, billing_month string, avg_temp double"))
    rows = {(r.building_id, r.utility_type): tuple(r)[2:] for r in found.collect()}
    assert rows.pop((99, "gas")) == (36, 65, 2.0, 0.0, 0.0, 0.0)
    assert rows.keys() == expected.keys()
    for key, row in rows.items():
        assert row == pytest.approx(expected[key], rel=1e-6, abs=1e-7), key
