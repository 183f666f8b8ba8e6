"""The portfolio audit as one lazily built graph of DataFrames.

:class:`Audit` wires the operators together over one folder of input tables.
Every stage is a cached property, so each query reuses the same plan objects;
nothing runs until an action is called.  :func:`run_audit` materialises the
stages that fan out (fragments, feature rows, models, predictions, findings)
as written tables, which both records every intermediate result and keeps
lineage short when executors are lost.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.config import AuditSettings
from meterlens.operators import baseline, bills, buildings, carbon, diagnostics, features, recommendations, reporting
from meterlens.operators import portfolio, weather
from meterlens.sources.bills import current_bills, current_uploads, read_bills
from meterlens.sources.responses import resolve_locations, unpack_daily_weather
from meterlens.sources.settings import current_settings
from meterlens.session import fresh_path
from meterlens.sources.tables import Tables

# Stages with several consumers, written once when an audit materialises.
MATERIALIZED_STAGES = frozenset({"model_stats", "models", "building_stats"})
# Results in full width.  Without an output folder, only the columns they can't be derived from are written.
RECORDED_STAGES = frozenset({"fragments", "features", "expected"})
MODEL_ROW_COLUMNS = ["building_id", "utility_type", "upload_id", "source_row", "billing_month", "usage", "usage_unit", "hdd", "cdd", "floor_area_sqft"]
SCORE_COLUMNS = ["building_id", "utility_type", "upload_id", "source_row", "billing_month", "usage", "floor_area_sqft", "predicted_intensity"]
MOST_BROADCAST = 10_000  # rows of a recommendation catalog


@dataclass
class Audit:
    """All audit stages over one set of input tables."""

    tables: Tables
    settings: AuditSettings = field(default_factory=AuditSettings)
    overrides: dict = field(default_factory=dict)
    materialize: bool = False
    output_root: str | None = None
    templates: DataFrame | None = None  # replaces the built-in recommendation catalog

    @classmethod
    def of(cls, spark: SparkSession, tables_dir: str, settings: AuditSettings | None = None,
           materialize: bool = False) -> "Audit":
        """Audit over ``tables_dir``; with ``materialize`` the fan-out stages are written once and reused."""
        return cls(Tables(spark, tables_dir), settings or AuditSettings(), materialize=materialize)

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def build(self, *stages: str) -> None:
        """Plan the named stages now; materialised stages are written in this call."""
        for name in stages:
            getattr(self, name)

    def _stage(self, name: str, build):
        """A stage's DataFrame: a supplied override, a written copy, or the lazy plan.

        Fan-out stages feed several later stages; writing them once to the
        shared working folder keeps Spark from recomputing the upstream plan
        for every consumer and keeps lineage short.
        """
        if name in self.overrides:
            return self.overrides[name]
        df = build()
        if self.materialize and (name in MATERIALIZED_STAGES or self.output_root and name in RECORDED_STAGES):
            df = self._write(name, df)
        return df

    @property
    def _narrow(self) -> bool:
        """Whether rows between stages are written with as few columns as possible."""
        return self.materialize and not self.output_root

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a stage once (under ``output_root`` when set) and return the written table."""
        path = f"{self.output_root}/{name}" if self.output_root else fresh_path(self.spark, name)
        df.write.mode("overwrite").parquet(path, compression="zstd")
        return self.spark.read.parquet(path)

    # Bills --------------------------------------------------------------
    @cached_property
    def current_bills(self) -> DataFrame:
        return current_bills(self.tables.bill_uploads, self.tables.utility_bills)

    @cached_property
    def current_uploads(self) -> DataFrame:
        return current_uploads(self.tables.bill_uploads)

    @cached_property
    def read_bills(self) -> DataFrame:
        return read_bills(self.tables.bill_uploads, self.tables.utility_bills)

    @cached_property
    def ingestion(self) -> bills.Ingestion:
        keep = self._write if self.materialize else None
        return bills.ingest(self.tables.bill_uploads, self.tables.utility_bills, keep)

    @cached_property
    def messages(self) -> DataFrame:
        return self._stage("messages", lambda: self.ingestion.messages(self.tables.bill_uploads))

    @cached_property
    def fragments(self) -> DataFrame:
        return self._stage("fragments", lambda: self.ingestion.fragments)

    @cached_property
    def billing_span(self) -> DataFrame:
        return bills.billing_span(self.ingestion)

    # Buildings and settings --------------------------------------------
    @cached_property
    def building_defaults(self) -> DataFrame:
        return buildings.building_defaults(self.tables.buildings)

    @cached_property
    def current_settings(self) -> DataFrame:
        return current_settings(self.tables.audit_settings)

    @cached_property
    def location_queries(self) -> DataFrame:
        return buildings.location_query(self.building_defaults, self.current_settings)

    # Weather -------------------------------------------------------------
    @cached_property
    def normalized_weather(self) -> tuple[DataFrame, DataFrame]:
        return weather.normalize_weather(self.tables.weather_monthly)

    @cached_property
    def locations(self) -> DataFrame:
        return resolve_locations(self.tables.geocode_responses)

    @cached_property
    def daily_weather(self) -> tuple[DataFrame, DataFrame]:
        return unpack_daily_weather(self.tables.archive_responses)

    @cached_property
    def weather_requests(self) -> DataFrame:
        return weather.building_requests(self.fragments, self.location_queries, self.billing_span)

    @cached_property
    def archive_months(self) -> tuple[DataFrame, DataFrame]:
        return weather.archive_weather_months(self.weather_requests, self.tables.archive_responses)

    @cached_property
    def location_weather(self) -> tuple[DataFrame, DataFrame]:
        return weather.building_location_weather(self.weather_requests, self.locations, self.tables.point_weather_responses)

    @cached_property
    def modelled_fragments(self) -> DataFrame:
        """Fragments as modelled: as split, or summed per month when the settings ask for it."""
        if self.settings.consolidate_months:
            return portfolio.consolidated_fragments(self.fragments)
        return self.fragments

    @cached_property
    def attached_weather(self) -> DataFrame:
        return weather.attach_weather(self.modelled_fragments, self.tables.buildings, self.normalized_weather[0])

    # Features and models -------------------------------------------------
    @cached_property
    def building_rows(self) -> tuple[DataFrame, DataFrame]:
        return features.attach_building(self.attached_weather, self.building_defaults)

    @cached_property
    def features(self) -> DataFrame:
        return self._stage("features", lambda: features.engineer_features(self.building_rows[0]))

    @cached_property
    def model_inputs(self) -> DataFrame:
        if self._narrow and "features" not in self.overrides:
            rows = self._write("model_rows", self.building_rows[0].select(*MODEL_ROW_COLUMNS))
            return features.model_inputs(features.engineer_features(rows))
        return features.model_inputs(self.features)

    @cached_property
    def models(self) -> DataFrame:
        return self._stage("models", lambda: baseline.fit_models(
            self.model_inputs, self.settings.baseline, self.model_stats))

    @cached_property
    def model_stats(self) -> DataFrame:
        return self._stage("model_stats", lambda: baseline.group_stats(self.model_inputs, self.settings.baseline))

    @cached_property
    def selection(self) -> DataFrame:
        built = "models" in self.overrides or "models" in self.__dict__  # they have these columns, too
        source = self.models if built else self.model_stats
        return baseline.select_model(source)

    @cached_property
    def scored(self) -> DataFrame:
        return baseline.score(self.model_inputs, self.models)

    @cached_property
    def expected(self) -> DataFrame:
        """Every feature row with its own fuel's expected usage and the actual-to-expected ratio."""
        def build():
            s = self.scored.select(*SCORE_COLUMNS)
            if self._narrow:
                s = self._write("scores", s)
            s = s.withColumn("predicted_usage", F.col("predicted_intensity") * F.col("floor_area_sqft"))
            elec = F.col("utility_type") == "electricity"
            p = F.col("predicted_usage")
            return s.select(
                "building_id", "utility_type", "upload_id", "source_row", "billing_month", "usage",
                F.when(elec, F.col("predicted_intensity")).alias("predicted_electric_kwh_per_sqft"),
                F.when(~elec, F.col("predicted_intensity")).alias("predicted_gas_therms_per_sqft"),
                "predicted_usage",
                F.when(p != 0, F.col("usage") / p).alias("actual_vs_expected_ratio"))
        return self._stage("expected", build)

    # Diagnostics and recommendations ------------------------------------
    @cached_property
    def ratios(self) -> DataFrame:
        return diagnostics.usage_ratios(self.expected)

    @cached_property
    def building_stats(self) -> DataFrame:
        return self._stage("building_stats", lambda: diagnostics.building_stats(
            self.ratios, self.selection, self.settings.diagnostics))

    @cached_property
    def findings(self) -> DataFrame:
        return self._stage("findings", lambda: diagnostics.findings(self.building_stats, self.settings.diagnostics))

    @cached_property
    def catalog(self) -> DataFrame:
        """The recommendation templates, broadcast unless a supplied catalog is unusually long."""
        known = recommendations.catalog(self.spark) if self.templates is None else self.templates
        return F.broadcast(known) if known.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST else known

    @cached_property
    def matched(self) -> DataFrame:
        return recommendations.match_recommendations(self.findings, self.catalog)

    @cached_property
    def ranked(self) -> DataFrame:
        return self._stage("ranked", lambda: recommendations.rank_recommendations(
            recommendations.score_recommendations(self.matched)))

    # Carbon ----------------------------------------------------------------
    @cached_property
    def emissions(self) -> DataFrame:
        return self._stage("emissions", lambda: carbon.emissions(self.fragments, self.current_settings))

    @cached_property
    def compliance(self) -> tuple[DataFrame, DataFrame]:
        return carbon.evaluate_compliance(self.emissions, self.current_settings)

    # Summaries -------------------------------------------------------------
    @cached_property
    def kpis(self) -> DataFrame:
        return reporting.kpis(self.expected, self.emissions, self.findings, self.ranked, self.compliance[0])

    @cached_property
    def report_quality(self) -> DataFrame:
        return reporting.report_quality(self.messages)

    @cached_property
    def report_actions(self) -> DataFrame:
        return reporting.report_actions(self.ranked)


class LookupAudit(Audit):
    """The audit on weather looked up by each building's address or ZIP instead of supplied weather.

    Buildings without looked-up weather are not modelled.
    """

    @cached_property
    def looked_up(self) -> DataFrame:
        """Monthly weather per building, written once."""
        return self._write("location_weather", self.location_weather[0])

    @cached_property
    def attached_weather(self) -> DataFrame:
        months = self.looked_up.select("building_id", "billing_month", "avg_temp", "hdd", "cdd")
        known = self.modelled_fragments.join(months.select("building_id").distinct(), "building_id", "left_semi")
        return known.join(months, ["building_id", "billing_month"], "left")
