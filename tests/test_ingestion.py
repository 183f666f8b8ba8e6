"""Bill ingestion: validation messages, unit conversion, month splitting and corrections."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import bill, building, upload, write_tables
from meterlens.plans import jobs
from meterlens.plans.audit import Audit


def _rows(df, *order):
    return [r.asDict() for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def tables(spark):
    # Uploads and bill lines are made up for the test; some values are deliberately corrupted.
    lines = [
        # Upload 1: a mid-month electricity bill in MWh and a March gas bill in MCF.
        bill(1, 10, 2, "2025-01-15", "2025-02-14", "Electricity", "1.5", " MWh", "310"),
        bill(1, 10, 3, "03/01/2025", "03/31/2025", " gas\t", "2", "MCF", "90"),
        # Upload 2: gas billed in kWh, rejected.
        bill(2, 20, 2, "2025-01-01", "2025-01-31", "gas", "100", "kwh", "10"),
        # Upload 3: several errors on one line, then a reversed period and a null utility.
        bill(3, 20, 2, "2023-02-30", "TBD", "electric", "n/a", "kwh", "$12.30"),
        bill(3, 20, 3, "2024-05-10", "2024-05-01", None, "1e3", None, "1,204.5"),
        # Upload 4 lacks usage_unit in its header; its lines carry null units.
        bill(4, 30, 2, "2025-01-01", "2025-01-31", "electricity", "10", None, "1"),
        # Upload 5 is replaced by upload 6; upload 6's line is delivered twice.
        bill(5, 40, 2, "2025-01-01", "2025-01-31", "electricity", "999", "kwh", "1"),
        bill(6, 40, 2, "2025/01/01", "2025-01-31 00:00:00", "electricity", "100", "kwh", "15"),
        bill(6, 40, 2, "2025/01/01", "2025-01-31 00:00:00", "electricity", "100", "kwh", "15"),
        # Upload 7: a one-day bill, a leap-day bill across two years and a negative adjustment.
        bill(7, 50, 2, "2024-02-29", "2024-02-29", "electricity", "24", "wh", "1"),
        bill(7, 50, 3, "2023-12-20", "2024-03-10", "gas", "8.2", "therm", "82"),
        bill(7, 50, 4, "2024-04-01", "2024-04-30", "gas", "-5", "Therms", "-1"),
    ]
    uploads = [
        upload(1, 10), upload(2, 20), upload(3, 20),
        upload(4, 30, header="billing_start, billing_end,utility_type,usage,cost,meter_note"),
        upload(5, 40), upload(6, 40, replaces=5), upload(7, 50, header="cost,usage_unit,usage,utility_type,billing_end,billing_start"),
    ]
    folder = write_tables(spark, utility_bills=lines, bill_uploads=uploads,
                          buildings=[building(b) for b in (10, 20, 30, 40, 50)])
    return folder


def test_split_and_convert(spark, tables):
    rows = _rows(jobs.ingest_bills(spark, tables).where("upload_id = 1"), "source_row", "billing_month")
    assert [(r["billing_month"], r["utility_type"], r["usage_unit"]) for r in rows] == [
        ("2025-01", "electricity", "kwh"), ("2025-02", "electricity", "kwh"), ("2025-03", "gas", "therms")]
    assert rows[0]["usage"] == pytest.approx(822.580645, abs=1e-9)
    assert rows[1]["usage"] == pytest.approx(677.419355, abs=1e-9)
    assert rows[0]["cost"] == pytest.approx(170.0) and rows[1]["cost"] == pytest.approx(140.0)
    assert rows[2]["usage"] == pytest.approx(20.74)
    assert str(rows[0]["billing_start"]) == "2025-01-15" and str(rows[0]["billing_end"]) == "2025-01-31"
    assert str(rows[1]["billing_start"]) == "2025-02-01" and str(rows[1]["billing_end"]) == "2025-02-14"


def test_wrong_unit_rejects_only_its_upload(spark, tables):
    errors = _rows(jobs.unsupported_units(spark, tables), "upload_id", "row")
    assert [(e["upload_id"], e["row"], e["message"]) for e in errors] == [
        (2, 2, "Unsupported usage_unit 'kwh' for utility_type 'gas'")]
    decisions = {r["upload_id"]: r["accepted"] for r in jobs.reject_invalid(spark, tables).collect()}
    assert decisions == {1: True, 2: False, 3: False, 4: False, 6: True, 7: True}
    fragment_uploads = {r["upload_id"] for r in jobs.ingest_bills(spark, tables).collect()}
    assert fragment_uploads == {1, 6, 7}


def test_missing_column(spark, tables):
    missing = _rows(jobs.missing_columns(spark, tables), "upload_id", "seq")
    assert [(m["upload_id"], m["seq"], m["column_name"], m["message"]) for m in missing] == [
        (4, 1, "usage_unit", "Missing required column: usage_unit")]


def test_message_order_within_an_upload(spark, tables):
    log = _rows(jobs.message_log(spark, tables).where("upload_id = 3"), "seq")
    assert [(m["seq"], m["code"], m["row"], m["column_name"]) for m in log] == [
        (1, "data_source", None, None),
        (2, "invalid_value", 2, "billing_start"),
        (3, "invalid_value", 2, "billing_end"),
        (4, "invalid_value", 2, "usage"),
        (5, "invalid_value", 2, "cost"),
        (6, "unsupported_utility_type", 2, "utility_type"),
        (7, "invalid_value", 3, "cost"),
        (8, "invalid_billing_period", 3, "billing_end"),
        (9, "unsupported_utility_type", 3, "utility_type"),
    ]
    assert log[5]["message"] == "Unsupported utility_type: electric"
    assert log[8]["message"] == "Unsupported utility_type: <NA>"
    accepted = _rows(jobs.message_log(spark, tables).where("upload_id = 1"), "seq")
    assert [m["code"] for m in accepted] == ["data_source", "weather_source"]


def test_corrections_and_repeats(spark, tables):
    current = jobs.current_bills(spark, tables)
    assert current.where("upload_id = 5").count() == 0
    assert current.where("upload_id = 6").count() == 1
    frag = _rows(jobs.ingest_bills(spark, tables).where("upload_id = 6"), "billing_month")
    assert len(frag) == 1 and frag[0]["usage"] == 100.0


def test_days_and_conservation(spark, tables):
    pieces = _rows(jobs.split_periods(spark, tables).where("upload_id = 7"), "source_row", "billing_month")
    one_day = [p for p in pieces if p["source_row"] == 2]
    assert len(one_day) == 1 and one_day[0]["days"] == 1
    long_bill = [p["days"] for p in pieces if p["source_row"] == 3]
    assert long_bill == [12, 31, 29, 10]
    frags = jobs.ingest_bills(spark, tables).where("upload_id = 7 AND source_row = 3").collect()
    assert sum(f["usage"] for f in frags) == pytest.approx(8.2, abs=5e-7 * len(frags))
    negative = jobs.ingest_bills(spark, tables).where("upload_id = 7 AND source_row = 4").collect()
    assert negative[0]["usage"] == -5.0 and negative[0]["usage_unit"] == "therms"
    wh = jobs.ingest_bills(spark, tables).where("upload_id = 7 AND source_row = 2").collect()
    assert wh[0]["usage"] == pytest.approx(0.024)


def test_coercion(spark, tables):
    typed = {(r["upload_id"], r["source_row"]): r for r in jobs.coerce_bills(spark, tables).collect()}
    assert typed[(3, 2)]["billing_start"] is None and typed[(3, 2)]["usage"] is None
    assert typed[(3, 3)]["usage"] == 1000.0 and typed[(3, 3)]["cost"] is None
    assert typed[(1, 3)]["utility_type"] == "gas" and typed[(1, 3)]["usage_unit"] == "mcf"
    assert str(typed[(6, 2)]["billing_end"]) == "2025-01-31"
    assert (4, 2) not in typed


def test_read_bills_nulls_absent_columns(spark, tables):
    rows = {r["upload_id"]: r for r in jobs.read_bills(spark, tables).collect()}
    assert rows[4]["header_ok"] is False and rows[4]["usage_unit"] is None
    assert rows[7]["header_ok"] is True


def test_consolidated_months_model_one_row_per_month(spark, tables):
    from meterlens.config import AuditSettings
    from meterlens.plans.audit import Audit

    audit = Audit.of(spark, tables, AuditSettings(consolidate_months=True))
    rows = audit.model_inputs.where("building_id = 50 AND utility_type = 'gas'").collect()
    months = sorted(r["billing_month"] for r in rows)
    assert months == sorted(set(months))
    assert all(r["upload_id"] is None for r in rows)


def test_bill_lines_are_shuffled_once(spark):
    """Besides the lines, only uploads and the ids that corrections replace are shuffled, also when nothing is broadcast."""
    folder = write_tables(spark, bill_uploads=[upload(1, 1), upload(2, 2)], utility_bills=[
        bill(1, 1, 2, "2025-01-01", "2025-01-31", "gas", "1", "therms", "5"), bill(2, 2, 2, "2025-01-01", "2025-01-31", "gas", "x", "therms", "5")])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        accepted = Audit.of(spark, folder).ingestion.accepted_lines
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            accepted.explain()
        assert [r.upload_id for r in accepted.collect()] == [1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.getvalue().count("Exchange") == 3


def test_repeated_deliveries_are_dropped_without_sorted_aggregation(spark, tables):
    # An aggregate over text columns falls back to sorting and merging row by row.
    plan = jobs.read_bills(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
