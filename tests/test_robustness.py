"""One building's odd data or an unusual file layout never affects other results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterlens.functions.columns import exact_sum
from meterlens.operators.baseline import _solver
from meterlens.operators.carbon import emissions_by_year
from meterlens.operators.weather import normalize_weather
from meterlens.plans import jobs
from meterlens.streaming import jobs as streaming_jobs
from tests.conftest import bill, building, upload, write_tables


def test_sum_with_a_value_too_large_for_decimals(spark):
    rows = [(1, 0.1), (1, 0.2), (2, 1e40), (2, 1.0), (3, None)]
    got = {r.k: r.s for r in spark.createDataFrame(rows, "k int, v double").groupBy("k").agg(exact_sum(F.col("v")).alias("s")).collect()}
    assert got == {1: 0.3, 2: 1e40, 3: None}


def test_yearly_compliance_is_null_without_a_limit(spark):
    fragments = spark.createDataFrame([(b, "electricity", "kwh", 1000.0, "2023-05") for b in (1, 2, 3)],
                                      "building_id long, utility_type string, usage_unit string, usage double, billing_month string")
    settings = spark.createDataFrame([(1, None, None, 0.01), (2, None, None, None)],
                                     "building_id long, electricity_mtco2e_per_kwh double, gas_mtco2e_per_therm double, emissions_limit_mtco2e double")
    got = {r.building_id: r for r in emissions_by_year(fragments, settings).collect()}
    assert got[1].excess_emissions_mtco2e > 0 and got[1].compliant is False
    assert all(got[b].excess_emissions_mtco2e is None and got[b].compliant is None for b in (2, 3))


def test_solver_leaves_other_groups_alone():
    columns = {f"c{i}{j}": float(i == j) for i in range(1, 6) for j in range(i, 6)} | {f"c{i}y": 1.0 for i in range(1, 6)}
    columns |= {f"mean_x{i}": 0.0 for i in range(1, 6)} | {"mean_y": 2.0, "utility_type": "gas"}
    rows = pd.DataFrame([columns | {"building_id": 1}, columns | {"building_id": 2, "c11": np.nan}])
    out = next(_solver(1e-10)(iter([rows])))
    assert out.intercept[0] == 2.0 and np.isnan(out.intercept[1])


@pytest.mark.parametrize("parts", [1, 3])
def test_bills_stream_from_any_number_of_files(spark, parts):
    folder = write_tables(spark, buildings=[building(1)], bill_uploads=[upload(1, 1), upload(2, 1), upload(3, 1)])
    lines = [bill(u, 1, 2, "2024-01-01", "2024-01-31", "electricity", "100", "kwh", "9") for u in (1, 2, 3)]
    schema = spark.read.parquet(f"{folder}/utility_bills.parquet").schema
    spark.createDataFrame(lines, schema).repartition(parts, "upload_id").write.mode("append").parquet(f"{folder}/utility_bills.parquet")
    assert streaming_jobs.stream_bill_fragments(spark, folder).count() == 3


def test_temperature_that_is_not_a_number_counts_as_missing(spark):
    weather = spark.createDataFrame([(1, 2024, 1, float("nan")), (1, 2024, 2, 30.0)], "location_id long, year int, month int, avg_temp double")
    got = {r.month: r for r in normalize_weather(weather)[0].collect()}
    assert got[1].avg_temp is None and got[1].hdd is None and got[1].cdd is None
    assert got[2].hdd == 35.0


def test_reports_cover_buildings_without_accepted_bills(spark):
    folder = write_tables(spark, buildings=[building(1), building(2)], bill_uploads=[upload(1, 1), upload(2, 2)], utility_bills=[
        bill(1, 1, 2, "2024-01-01", "2024-01-31", "electricity", "100", "kwh", "9"),
        bill(2, 2, 2, "2024-01-01", "2024-01-31", "steam", "100", "kwh", "9")])
    told = {r.building_id: r.narrative for r in jobs.narrative(spark, folder).collect()}
    assert "was audited" in told[1] and "could not be audited" in told[2]
    totals = {(r.building_id, r.label) for r in jobs.report_totals(spark, folder).collect()}
    assert (1, "Annual electricity (kWh)") in totals and {label for b, label in totals if b == 2} == {"Key figures", "Carbon", "Compliance"}
    assert {r.building_id for r in jobs.audit_report(spark, folder).collect()} == {1, 2}
