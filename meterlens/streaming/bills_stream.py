"""Streaming bill ingestion with per-upload upserts and running energy totals.

Bill lines arrive as a stream (files landing in a folder, in arrival order);
uploads and settings are tables.  Each micro-batch:

1. appends its lines to a line store, partitioned by a hash bucket of the
   upload and by batch id, so a replayed batch overwrites itself;
2. re-validates every upload it touches (and any upload a correction in it
   replaces) on all of that upload's lines received so far, using the same
   operators as batch ingestion;
3. writes a new *version* of those uploads' fragments and messages: the
   current fragment table is, per upload, the rows of its latest version, so a
   late bad line or a correction withdraws earlier fragments;
4. adds the change in each affected building's exact (decimal) energy sums to
   a per-building totals log, again as a version keyed by batch id.

Every write replaces the batch's own partitions only, and every read of earlier
state filters ``batch_id < current``, so a batch replayed after a restart from
the checkpoint gives the same result and nothing counts twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from meterlens.operators import bills as bill_ops
from meterlens.operators.carbon import EMISSION_COLUMNS
from meterlens.config import DEFAULT_ELECTRICITY_FACTOR, DEFAULT_GAS_FACTOR
from meterlens.functions.columns import round_half_even
from meterlens.sources.bills import LINE_COLUMNS
from meterlens.sources.tables import UTILITY_BILLS

EXACT = "decimal(38,6)"
# Usage too large for an exact decimal is added up apart, as doubles.
SUMS = {"kwh": EXACT, "therms": EXACT, "large_kwh": "double", "large_therms": "double", "fragment_count": "bigint"}
TOTALS = f"building_id bigint, {', '.join(f'{c} {t}' for c, t in SUMS.items())}, batch_id int"
VERSIONS = "upload_id bigint, building_id bigint, batch_id int"
# Hash buckets of the line store; a batch re-reads only the buckets of the uploads it touches.
BUCKETS = 64


@dataclass(frozen=True)
class StreamStore:
    """Folders of the streaming state under one root."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    @property
    def lines(self) -> str:
        return os.path.join(self.root, "lines")

    @property
    def parsed(self) -> str:
        return os.path.join(self.root, "parsed_lines")

    @property
    def versions(self) -> str:
        return os.path.join(self.root, "upload_versions")

    @property
    def fragments(self) -> str:
        return os.path.join(self.root, "fragments")

    @property
    def messages(self) -> str:
        return os.path.join(self.root, "messages")

    @property
    def totals(self) -> str:
        return os.path.join(self.root, "energy_totals")


def _state(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A state table; empty as long as no batch has written rows to it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _write_batch(df: DataFrame, path: str, batch_id: int, *partition_cols: str) -> None:
    """Write a batch's own partition; a replayed batch replaces what its first attempt wrote, also with nothing."""
    df.drop("batch_id").write.mode("overwrite").partitionBy(*partition_cols).parquet(f"{path}/batch_id={batch_id}")


def _bucket(col: str = "upload_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def latest_rows(versions: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Rows of each key's latest version (an upsert log read as a table)."""
    latest = versions.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, [key, "batch_id"])


def _energy_sums(fragments: DataFrame) -> DataFrame:
    def totals(utility: str, unit: str) -> list[Column]:
        usage = F.when((F.col("utility_type") == utility) & (F.col("usage_unit") == unit), F.col("usage"))
        fits = usage.try_cast("decimal(28,6)")
        return [F.coalesce(F.sum(fits), F.lit(0)).cast(EXACT).alias(unit),
                F.coalesce(F.sum(F.when(fits.isNull(), usage)), F.lit(0.0)).alias(f"large_{unit}")]

    return fragments.groupBy("building_id").agg(*totals("electricity", "kwh"), *totals("gas", "therms"),
                                                F.count(F.lit(1)).alias("fragment_count")).select("building_id", *SUMS)


class BillStreamProcessor:
    """The ``foreachBatch`` body: upsert fragments, messages and energy totals per batch.

    ``load_uploads`` is called for every batch, so uploads and corrections
    registered while the stream runs are seen by the next batch.
    """

    def __init__(self, load_uploads: Callable[[SparkSession], DataFrame], store: StreamStore):
        self.load_uploads = load_uploads
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = self.store
        self.uploads = self.load_uploads(spark)
        lines = batch.select(*LINE_COLUMNS).withColumn("bucket", _bucket()).withColumn("batch_id", F.lit(batch_id))
        # One writer per bucket, so a batch adds at most one file per bucket.
        _write_batch(lines.repartition("bucket"), store.lines, batch_id, "bucket")

        touched = lines.select("upload_id").distinct()
        # Replaced uploads that still have messages are withdrawn, even if their correction brings no lines.
        previous = _state(spark, store.versions, VERSIONS).where(F.col("batch_id") < batch_id)
        replaced = self.uploads.where(F.col("replaces_upload_id").isNotNull()).select(F.col("replaces_upload_id").alias("upload_id")).distinct()
        logged = _state(spark, store.messages, "upload_id bigint, batch_id int").where(F.col("batch_id") < batch_id)
        standing = latest_rows(previous.join(replaced, "upload_id", "left_semi"), logged, "upload_id").select("upload_id")
        affected = touched.unionByName(standing).distinct().withColumn("bucket", _bucket())

        # Only earlier lines have to be searched: all of this batch belong to uploads it touches.
        stored_lines = _state(spark, store.lines, lines.schema)
        earlier = stored_lines.where(F.col("batch_id") < batch_id).join(affected, ["bucket", "upload_id"], "left_semi")
        received = stored_lines.where(F.col("batch_id") == batch_id).select(*LINE_COLUMNS).unionByName(earlier.select(*LINE_COLUMNS))

        def keep(_: str, parsed: DataFrame) -> DataFrame:
            _write_batch(parsed, store.parsed, batch_id)
            return spark.read.schema(parsed.schema).parquet(f"{store.parsed}/batch_id={batch_id}")

        ingestion = bill_ops.ingest(self.uploads, received, keep)
        owners = self.uploads.select("upload_id", "building_id")
        version = (affected.join(owners, "upload_id", "left").select("upload_id", "building_id")
                   .withColumn("batch_id", F.lit(batch_id)))
        fragments = ingestion.fragments.select(*bill_ops.fragment_columns()).withColumn("batch_id", F.lit(batch_id))
        messages = (ingestion.messages(self.uploads).join(affected.select("upload_id"), "upload_id", "left_semi")
                    .withColumn("batch_id", F.lit(batch_id)))

        # Energy before this batch, for the affected uploads only.
        old = latest_rows(previous.join(affected.select("upload_id"), "upload_id", "left_semi"),
                          _state(spark, store.fragments, fragments.schema).where(F.col("batch_id") < batch_id), "upload_id")

        # The versions come last, as they decide which uploads a replayed batch withdraws.
        _write_batch(fragments, store.fragments, batch_id)
        _write_batch(messages, store.messages, batch_id)
        _write_batch(version, store.versions, batch_id)

        new_sums = _energy_sums(_state(spark, store.fragments, fragments.schema).where(F.col("batch_id") == batch_id))
        old_sums = _energy_sums(old).select("building_id", *[(-F.col(c)).alias(c) for c in SUMS])
        buildings = _state(spark, store.versions, VERSIONS).where(
            (F.col("batch_id") == batch_id) & F.col("building_id").isNotNull()).select("building_id").distinct()
        prior = _state(spark, store.totals, TOTALS).where(F.col("batch_id") < batch_id)
        latest = latest_rows(prior.select("building_id", "batch_id"), prior, "building_id")
        merged = buildings.select("building_id", *[F.lit(0).cast(t).alias(c) for c, t in SUMS.items()])
        for part in (new_sums, old_sums, latest):
            merged = merged.unionByName(part.select("building_id", *SUMS).join(buildings, "building_id", "left_semi"))
        _write_batch(merged.groupBy("building_id").agg(*[F.sum(c).cast(t).alias(c) for c, t in SUMS.items()]), store.totals, batch_id)


def run_bill_stream(spark: SparkSession, source_dir: str, load_uploads: Callable[[SparkSession], DataFrame],
                    store: StreamStore,
                    glob: str = "*.parquet", max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None) -> None:
    """Consume every bill file available under ``source_dir``, then stop (restartable).

    A batch takes ``max_files_per_trigger`` files or, if given, as many as fit into
    ``max_bytes_per_trigger``: every batch has a fixed cost, which many small files should share.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_bytes_per_trigger is None else ("maxBytesPerTrigger", max_bytes_per_trigger)
    stream = (spark.readStream.schema(UTILITY_BILLS)
              .option(*limit)
              .option("pathGlobFilter", glob)
              .parquet(source_dir))
    query = (stream.writeStream.foreachBatch(BillStreamProcessor(load_uploads, store))
             .option("checkpointLocation", store.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_fragments(spark: SparkSession, store: StreamStore) -> DataFrame:
    """The fragment table: each upload's rows from its latest version."""
    return latest_rows(spark.read.parquet(store.versions), spark.read.parquet(store.fragments),
                       "upload_id").select(*bill_ops.fragment_columns())


def current_messages(spark: SparkSession, store: StreamStore) -> DataFrame:
    return latest_rows(spark.read.parquet(store.versions), spark.read.parquet(store.messages),
                       "upload_id").drop("batch_id")


def current_emissions(spark: SparkSession, store: StreamStore, settings: DataFrame) -> DataFrame:
    """Running emissions per building with fragments, from the latest energy totals."""
    totals = spark.read.parquet(store.totals)
    latest = latest_rows(totals.select("building_id", "batch_id"), totals, "building_id") \
        .where(F.col("fragment_count") > 0)
    factors = settings.select("building_id", "electricity_mtco2e_per_kwh", "gas_mtco2e_per_therm")
    joined = latest.join(factors, "building_id", "left")
    ef = F.coalesce(F.col("electricity_mtco2e_per_kwh"), F.lit(DEFAULT_ELECTRICITY_FACTOR))
    gf = F.coalesce(F.col("gas_mtco2e_per_therm"), F.lit(DEFAULT_GAS_FACTOR))
    kwh, therms = (F.col(c).cast("double") + F.col(f"large_{c}") for c in ("kwh", "therms"))
    e, g = kwh * ef, therms * gf
    return joined.select(
        "building_id", round_half_even(kwh, 6).alias("electricity_kwh"),
        round_half_even(therms, 6).alias("gas_therms"),
        round_half_even(e, 6).alias("electricity_mtco2e"), round_half_even(g, 6).alias("gas_mtco2e"),
        round_half_even(e + g, 6).alias("annual_emissions_mtco2e"),
        ef.alias("electricity_mtco2e_per_kwh"), gf.alias("gas_mtco2e_per_therm")).select(*EMISSION_COLUMNS)
