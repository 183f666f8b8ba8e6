"""Jobs over the generated portfolio tables: partition independence and cross-job consistency."""

from __future__ import annotations

import os

import pytest

from meterlens.plans import jobs


def _sorted(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["kpis", "run_diagnostics", "message_log", "consolidate_months"])
def test_results_do_not_depend_on_partitioning(spark, tables, name):
    results = []
    for partitions in (3, 11):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        results.append(_sorted(getattr(jobs, name)(spark, tables)))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]


def test_fragments_conserve_accepted_usage(spark, tables):
    from pyspark.sql import functions as F
    from meterlens.operators.bills import normalize_units
    from meterlens.plans.audit import Audit

    audit = Audit.of(spark, tables)
    accepted = audit.ingestion.accepted_lines.select("upload_id", "source_row")
    converted = normalize_units(audit.ingestion.typed).join(accepted, ["upload_id", "source_row"])
    pieces = audit.fragments.groupBy("upload_id", "source_row").agg(
        F.sum("usage").alias("total"), F.count(F.lit(1)).alias("n"))
    bad = (converted.join(pieces, ["upload_id", "source_row"])
           .where(F.abs(F.col("total") - F.col("usage")) > F.col("n") * 5e-7 + 1e-9 * F.abs(F.col("usage"))))
    assert bad.count() == 0
    assert converted.count() == pieces.count()


def test_message_sequences_are_dense(spark, tables):
    from pyspark.sql import functions as F
    log = jobs.message_log(spark, tables)
    per = log.groupBy("upload_id").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                                       F.count(F.lit(1)).alias("n"))
    assert per.where((F.col("lo") != 1) | (F.col("hi") != F.col("n"))).count() == 0
    first = log.where(F.col("seq") == 1).groupBy("code").count().collect()
    assert [r["code"] for r in first] == ["data_source"]


def test_kpis_match_parts(spark, tables):
    kpis = {r["building_id"]: r for r in jobs.kpis(spark, tables).collect()}
    findings = jobs.run_diagnostics(spark, tables).groupBy("building_id").count().collect()
    for r in findings:
        assert kpis[r["building_id"]]["diagnostic_count"] == r["count"]
    ranked = jobs.rank_recommendations(spark, tables).groupBy("building_id").count().collect()
    for r in ranked:
        assert kpis[r["building_id"]]["recommendation_count"] == r["count"]
    billed = {r["building_id"] for r in jobs.ingest_bills(spark, tables).select("building_id").distinct().collect()}
    assert set(kpis) <= billed


def test_run_audit_writes_stages_and_returns_kpis(spark, tables):
    import tempfile

    from meterlens.plans.outputs import run_audit, write_results

    root = tempfile.mkdtemp(prefix="audit-out-") + "/run"
    audit = run_audit(spark, tables, output_dir=root)
    assert _sorted(audit.kpis) == _sorted(jobs.kpis(spark, tables))
    for name in ["parsed_lines", "fragments", "messages", "features", "models", "expected", "findings",
                 "ranked", "emissions", "compliance", "kpis", "weather_requests_to_fetch"]:
        assert spark.read.parquet(f"{root}/{name}").columns, name
    records = write_results(audit, output_dir=root + "-json")
    import json
    sample = {r["record_type"]: json.loads(r["record_json"]) for r in records.collect()}
    assert set(sample) == {"message", "model", "finding", "recommendation", "emissions", "compliance"}
    assert "evidence" in sample["finding"] and isinstance(sample["finding"]["evidence"], list)
    assert set(sample["model"]) == {"building_id", "utility_type", "n_rows", "model_type", "training_mode",
                                    "confidence"}


def test_reports_follow_the_layout(spark, tables):
    narratives = jobs.narrative(spark, tables).collect()
    assert narratives and all(r["narrative"].count(". ") >= 4 for r in narratives)
    reports = jobs.audit_report(spark, tables).collect()
    text = reports[0]["report_text"].splitlines()
    assert text[0].startswith("Energy Audit Report")
    order = ["Building name", "Data quality", "Annual electricity (kWh)", "Disclaimer"]
    positions = [next(i for i, line in enumerate(text) if line.startswith(label)) for label in order]
    assert positions == sorted(positions)
    actions = jobs.report_actions(spark, tables).collect()
    assert all(a["rank"] <= 6 and a["trace_text"].startswith("Diagnostic code: ") for a in actions)
    assert all(len(a["trace_text"].split("; ")) <= 5 for a in actions)


def test_audits_write_narrow_rows_between_stages(spark, tables):
    from meterlens.plans.audit import Audit

    written = {}

    class Recorded(Audit):
        def _write(self, name, df):
            written[name] = df.columns
            return super()._write(name, df)

    audit = Recorded.of(spark, tables, materialize=True)
    assert audit.findings.count() > 0
    assert not {"fragments", "features", "expected"} & set(written)
    assert {"billing_start", "cost", "address", "building_name"}.isdisjoint(written["model_rows"] + written["scores"])


def test_large_buildings_have_the_same_trend(spark, tables, monkeypatch):
    from meterlens.operators import diagnostics

    def found():  # sums of doubles differ in their last digits by the order of rows
        return [tuple(round(v, 10) if isinstance(v, float) else v for v in row) for row in _sorted(jobs.worsening_trend(spark, tables))]

    at_once = found()
    monkeypatch.setattr(diagnostics, "LARGE_BUILDING", 20)
    assert at_once and found() == at_once
