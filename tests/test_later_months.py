"""Scoring of later months with models that were fitted and stored before."""

from conftest import bill, building, upload, write_tables
from meterlens.plans import jobs


def test_later_months_do_not_change_the_models_that_score_them(spark):
    months = [("2023-10", 31, 1000), ("2023-11", 30, 3000), ("2024-01", 31, 10), ("2024-02", 29, 900000)]
    lines = [bill(1, 1, i, f"{m}-01", f"{m}-{days}", "electricity", str(usage), "kwh", "10") for i, (m, days, usage) in enumerate(months)]
    lines.append(bill(1, 1, 9, "2024-01-01", "2024-01-31", "gas", "50", "therms", "10"))
    folder = write_tables(spark, buildings=[building(1, area=1000.0)], bill_uploads=[upload(1, 1)], utility_bills=lines,
                          weather_monthly=[(1, 2023, 10, 65.0), (1, 2023, 11, 67.0), (1, 2024, 1, 70.0), (1, 2024, 2, 60.0)])
    found = {(r.utility_type, r.billing_month): round(r.predicted_usage, 6) for r in jobs.score_later_months(spark, folder).collect()}
    # Mean intensity 2 at a mean of 1 cooling degree; gas has no earlier bills, so no model.
    assert found == {("electricity", "2024-01"): 2 * (1 + 5) / (1 + 1) * 1000, ("electricity", "2024-02"): 1000.0}
