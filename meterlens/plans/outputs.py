"""Written audit results: the full run, JSON exports and scoring with stored models.

Written tables live under the session's shared working folder
(``spark.checkpoint.dir``) unless an explicit output folder is given.  Each
stage is written once and read back, which cuts the lineage of everything
downstream, so a lost executor recomputes from the last written stage rather
than from the raw bills.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import baseline, diagnostics, weather
from meterlens.operators.features import model_inputs
from meterlens.plans.audit import Audit, LookupAudit
from meterlens.session import fresh_path, work_dir
from meterlens.sources.responses import location_misses


def _out_root(spark: SparkSession, output_dir: str | None, name: str) -> str:
    if output_dir:
        return output_dir.rstrip("/")
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def output_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where jobs over one folder of input tables leave their outputs; every rerun replaces them."""
    name = os.path.basename(tables_dir.rstrip("/"))
    return f"{work_dir(spark)}/outputs/{name}-{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"


def publish(audit: Audit, **tables: DataFrame) -> None:
    """Write tables under their names into the output folder of the audit's inputs."""
    for name, df in tables.items():
        write_table(df, f"{output_folder(audit.spark, audit.tables.tables_dir)}/{name}")


def published(audit: Audit, name: str, df: DataFrame) -> DataFrame:
    """Publish a job's own result, and return it from a copy that no rerun replaces."""
    kept = write_table(df, fresh_path(audit.spark, name))
    publish(audit, **{name: kept})
    return kept


def quarantined_lines(audit: Audit) -> DataFrame:
    """The lines, as uploaded, of all rejected uploads."""
    rejected = audit.ingestion.decisions.where("NOT accepted").select("upload_id")
    return audit.ingestion.read.drop("received_at").join(rejected, "upload_id", "left_semi")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def run_audit(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> Audit:
    """Run the whole audit, writing every intermediate result; returns the audit over written stages.

    Written, in order: messages and fragments; feature rows; models; predictions
    (expected usage); findings; ranked recommendations; emissions and
    compliance; KPIs; then the weather side outputs (geocoding misses,
    unusable stored answers, buildings without stored weather, requests to
    fetch).  Error outputs (rejected buildings and locations, unknown
    compliance modes) are written beside them.  A building whose inputs fail validation only loses its
    own rows; every other building is audited normally.
    """
    root = _out_root(spark, output_dir, "audit")
    audit = write_audit(Audit.of(spark, tables_dir, materialize=True), root)
    _keep(audit, "weather_requests", audit.weather_requests)
    write_weather_reports(audit, root)
    return audit


def _keep(audit: Audit, name: str, df: DataFrame) -> None:
    """Write a stage under the audit's output folder and let the audit go on from the written table."""
    written = write_table(df, f"{audit.output_root}/{name}")
    audit.overrides[name] = written
    audit.__dict__[name] = written


def write_audit(audit: Audit, root: str) -> Audit:
    """Write all stages, results and error outputs of an audit on supplied weather under ``root``."""
    audit.output_root = root
    # Parsed lines, fragments, feature rows, models, predictions and rule statistics are
    # written under ``root`` as the audit reaches them.
    audit.build("fragments", "features", "models", "expected", "building_stats")
    for name in ("messages", "findings", "ranked", "emissions"):
        _keep(audit, name, getattr(audit, name))
    write_table(audit.compliance[0], f"{root}/compliance")
    write_table(audit.compliance[1], f"{root}/compliance_errors")
    write_table(quarantined_lines(audit), f"{root}/quarantined_lines")
    write_table(audit.building_rows[1], f"{root}/rejected_buildings")
    write_table(audit.normalized_weather[1], f"{root}/rejected_locations")
    _keep(audit, "kpis", audit.kpis)
    return audit


def run_lookup_audit(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Audit on looked-up weather, with its results written; returns the KPIs and the resolved place per building.

    Written beside the results: the buildings left out for lack of weather or for their floor area.
    """
    audit = LookupAudit.of(spark, tables_dir, materialize=True)
    root = audit.output_root = _out_root(spark, output_dir, "lookup-audit")
    audit.build("fragments", "looked_up", "features", "models", "expected", "building_stats")
    for name in ("findings", "ranked", "emissions"):
        written = write_table(getattr(audit, name), f"{root}/{name}")
        audit.__dict__[name] = written
    compliance, errors = audit.compliance
    audit.__dict__["compliance"] = write_table(compliance, f"{root}/compliance"), write_table(errors, f"{root}/compliance_errors")
    write_table(audit.location_weather[1], f"{root}/buildings_without_weather")
    write_table(audit.building_rows[1], f"{root}/rejected_buildings")
    places = audit.location_queries.join(audit.locations.select("location_query", F.col("label").alias("resolved_location")), "location_query", "left")
    kpis = audit.kpis.join(places.select("building_id", "resolved_location"), "building_id", "left")
    return write_table(kpis.select("building_id", "resolved_location", *audit.kpis.columns[1:]), f"{root}/kpis")


def write_location_weather(audit: Audit, output_dir: str | None = None) -> DataFrame:
    """Write monthly weather by resolved coordinates and the buildings without it; returns the weather."""
    root = _out_root(audit.spark, output_dir, "location-weather")
    months, without = audit.location_weather
    write_table(without, f"{root}/buildings_without_weather")
    return write_table(months, f"{root}/location_weather")


def write_unaudited_messages(audit: Audit, outcomes: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write audit outcomes and the validation messages of buildings that can't be audited; returns the outcomes."""
    root = _out_root(audit.spark, output_dir, "outcomes")
    outcomes = write_table(outcomes, f"{root}/outcomes")
    write_table(audit.messages.join(outcomes.where("outcome <> 'audited'").select("building_id"), "building_id", "left_semi"), f"{root}/unaudited_messages")
    return outcomes


def write_weather_reports(audit: Audit, root: str) -> None:
    """Write the weather lookups' side outputs: geocoding misses, unusable stored answers,
    buildings without stored daily weather, and the requests to hand to the fetcher."""
    write_table(location_misses(audit.locations), f"{root}/location_misses")
    write_table(audit.daily_weather[1], f"{root}/unusable_weather_responses")
    write_table(audit.archive_months[1], f"{root}/buildings_without_daily_weather")
    write_table(weather.missing_requests(audit.weather_requests, audit.tables.archive_responses),
                f"{root}/weather_requests_to_fetch")


RECORD_SOURCES = ("message", "model", "finding", "recommendation", "emissions", "compliance")


def result_records(audit: Audit) -> dict[str, DataFrame]:
    """The exported record tables by record type, each with its own columns."""
    ranked = audit.ranked.select("building_id", "rank", "recommendation_code", "title",
                                 "source_diagnostic_code", "ranking_score")
    return {
        "message": audit.messages,
        "model": audit.selection,
        "finding": audit.findings.select(*diagnostics.FINDING_COLUMNS),
        "recommendation": ranked,
        "emissions": audit.emissions,
        "compliance": audit.compliance[0],
    }


def write_results(audit: Audit, output_dir: str | None = None) -> DataFrame:
    """Export each record type as JSON lines into its own folder, replacing any earlier export.

    Without ``output_dir`` they go to the output folder of the input tables.  Each record is one JSON object whose keys are exactly the source row's
    columns; nulls are written as JSON null.  Returns all records as
    ``(record_type, building_id, record_json)``.
    """
    root = output_dir.rstrip("/") if output_dir else f"{output_folder(audit.spark, audit.tables.tables_dir)}/results"
    out = None
    for record_type, df in result_records(audit).items():
        records = df.select(F.lit(record_type).alias("record_type"), "building_id",
                            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record_json"))
        records.select("record_json").write.mode("overwrite").text(f"{root}/{record_type}")
        out = records if out is None else out.unionByName(records)
    return out


def stored_models_scoring(audit: Audit, train_until: str, score_from: str,
                          output_dir: str | None = None) -> DataFrame:
    """Fit baselines on months up to ``train_until``, store them, and score months from ``score_from``.

    Scoring reads the stored models table only, so the same table can score
    any later batch of months.
    """
    spark = audit.spark
    inputs = model_inputs(audit.features)
    train = inputs.where(F.col("billing_month") <= train_until)
    later = inputs.where(F.col("billing_month") >= score_from)
    path = f"{_out_root(spark, output_dir, 'models')}/models"
    stored = write_table(baseline.fit_models(train, audit.settings.baseline), path)
    scored = baseline.score(later, stored)
    return scored.select("building_id", "utility_type", "upload_id", "source_row", "billing_month",
                         "model_type", "predicted_intensity", "predicted_usage")

