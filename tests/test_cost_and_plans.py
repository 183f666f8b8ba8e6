"""Cost changes by cause and plans to meet emissions limits, against plain calculations on made-up figures."""

import calendar
import random

import pytest

from meterlens.operators.carbon import compliance_plan
from meterlens.operators.trends import cost_change_drivers


def test_cost_changes_add_up(spark):
    rng = random.Random(3)
    monthly, expected, known = [], [], {}
    for b in (1, 2):
        for y in (2022, 2023, 2024):
            for m in range(1, 13):
                month = f"{y}-{m:02d}"
                days = calendar.monthrange(y, m)[1] - (rng.random() < 0.2)  # some months are billed in part
                usage, cost, parts = rng.uniform(50, 90), rng.uniform(5, 9), [rng.uniform(20, 40) for _ in range(2)]
                monthly.append((b, "gas", month, days, usage, cost))
                if rng.random() < 0.9:  # the others have no expected usage
                    expected += [(b, "gas", i, 1, month, p + d) for i, p in enumerate(parts) for d in ((-1.0, 1.0) if i else (0.0,))]
                    if days == calendar.monthrange(y, m)[1]:
                        known[b, y, m] = usage, cost, sum(parts)
    found = cost_change_drivers(
        spark.createDataFrame(monthly, "building_id long, utility_type string, billing_month string, days_covered long, usage double, cost double"),
        spark.createDataFrame(expected, "building_id long, utility_type string, upload_id long, source_row int, billing_month string, predicted_usage double")).collect()
    assert {(r.building_id, r.year) for r in found} == {(b, y) for b, y, m in known if (b, y - 1, m) in known}
    for r in found:
        months = [m for m in range(1, 13) if (r.building_id, r.year, m) in known and (r.building_id, r.year - 1, m) in known]
        U, C, E = (sum(known[r.building_id, r.year, m][i] for m in months) for i in range(3))
        u, c, e = (sum(known[r.building_id, r.year - 1, m][i] for m in months) for i in range(3))
        assert (r.months, r.utility_type) == (len(months), "gas")
        assert [r.cost_before, r.cost_after, r.price_effect, r.weather_effect, r.usage_effect] == pytest.approx(
            [c, C, C - U * c / u, (E - e) * c / u, (U - E - u + e) * c / u], abs=0.006)
        assert r.price_effect + r.weather_effect + r.usage_effect == pytest.approx(r.cost_after - r.cost_before, abs=0.03)


def test_plans_for_buildings_over_their_limit(spark):
    # 1000 kWh a month at 0.01 t each: 120 t in the full year 2023; 2024 is not complete.
    months = [f"2023-{m:02d}" for m in range(1, 13)] + ["2024-01"]
    fragments = spark.createDataFrame([(b, "electricity", "kwh", m, 1000.0) for b in range(1, 8) for m in months if (b, m) != (7, "2023-05")],
                                      "building_id long, utility_type string, usage_unit string, billing_month string, usage double")
    limits = {1: 110.0, 2: 110.0, 3: 110.0, 4: 120.0, 5: -1.0, 6: None, 7: 1.0}
    settings = spark.createDataFrame([(b, 0.01, 0.0, limit, 100.0) for b, limit in limits.items()],
                                     "building_id long, electricity_mtco2e_per_kwh double, gas_mtco2e_per_therm double, emissions_limit_mtco2e double, penalty_rate_usd_per_mtco2e double")
    actions = spark.createDataFrame([(1, 1, 4.0, 5.0), (1, 2, 6.0, 9.0), (1, 3, 1.0, 1.0), (2, 1, 3.0, 10.0), (4, 1, 3.0, 10.0)],
                                    "building_id long, rank int, carbon_low double, carbon_high double")
    found = compliance_plan(fragments, settings, actions).orderBy("building_id").collect()
    assert [tuple(r) for r in found] == [
        (1, 2023, 10.0, 11.0, 15.0, "reached", 2, 1000.0, 1000.0),
        (2, 2023, 10.0, 3.0, 10.0, "possible", None, 1000.0, 300.0),
        (3, 2023, 10.0, 0.0, 0.0, "not_reached", None, 1000.0, 0.0)]
