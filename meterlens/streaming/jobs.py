"""Named streaming jobs over a folder of input tables.

The bill lines table is consumed as a file stream; uploads and settings are
read as tables.  State lives in a fresh folder under the session's shared
working folder, so a rerun of the job starts clean while a restart of the same
stream resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlens.session import fresh_path
from meterlens.sources.settings import current_settings
from meterlens.sources.tables import read_table
from meterlens.streaming.bills_stream import (StreamStore, current_emissions, current_fragments,
                                              run_bill_stream)

BATCH_BYTES = 2 << 30  # of bill files


def _run(spark: SparkSession, tables_dir: str) -> StreamStore:
    store = StreamStore(fresh_path(spark, "bill-stream"))
    def load_uploads(session: SparkSession) -> DataFrame:
        return read_table(session, tables_dir, "bill_uploads")

    # A pattern, as a file stream takes a plain path for a folder while the table can be a single file.
    run_bill_stream(spark, f"{tables_dir.rstrip('/')}/utility_bills.parque[t]", load_uploads, store, glob="*", max_bytes_per_trigger=BATCH_BYTES)
    return store


def stream_bill_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fragment table after streaming every bill line received."""
    return current_fragments(spark, _run(spark, tables_dir))


def stream_emissions_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-building energy and emissions after streaming every bill line received."""
    store = _run(spark, tables_dir)
    settings = current_settings(read_table(spark, tables_dir, "audit_settings"))
    return current_emissions(spark, store, settings)
