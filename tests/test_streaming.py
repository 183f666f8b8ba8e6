"""Streaming ingestion converges to batch ingestion, withdraws rejected or replaced uploads,
and survives a restart from its checkpoint without double counting."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from conftest import bill, upload, write_tables
from meterlens.operators import bills as bill_ops
from meterlens.operators.carbon import emissions
from meterlens.sources.settings import current_settings
from meterlens.sources.tables import AUDIT_SETTINGS, BILL_UPLOADS, UTILITY_BILLS
from meterlens.streaming.bills_stream import (StreamStore, current_emissions, current_fragments, current_messages,
                                              run_bill_stream)
from meterlens.streaming.jobs import _run, stream_bill_fragments

T1, T2, T3 = dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1), dt.datetime(2025, 9, 1)


def _land(spark, folder, rows, name):
    """Drop one file of bill lines into the landing folder, as a file arriving."""
    os.makedirs(folder, exist_ok=True)
    frame = spark.createDataFrame(rows, UTILITY_BILLS).toPandas()
    frame["received_at"] = frame["received_at"].dt.tz_localize("UTC").astype("datetime64[us, UTC]")
    pq.write_table(pa.Table.from_pandas(frame, preserve_index=False), f"{folder}/{name}.parquet")


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*sorted(df.columns)).collect())


def _batch_fragments(spark, uploads_path, lines):
    uploads = spark.read.parquet(uploads_path)
    return bill_ops.ingest(uploads, spark.createDataFrame(lines, UTILITY_BILLS)).fragments.select(
        *bill_ops.fragment_columns())


def test_stream_converges_to_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, uploads_path = f"{root}/landing", f"{root}/uploads"
    # Bill lines are made up for the test, including an unsupported unit and a repeated delivery.
    first = [
        bill(1, 10, 2, "2025-01-01", "2025-01-31", "electricity", "100", "kwh", "10", T1),
        bill(1, 10, 3, "2025-01-01", "2025-01-31", "gas", "10", "therms", "5", T1),
        bill(2, 20, 2, "2025-01-15", "2025-02-14", "electricity", "300", "kwh", "30", T1),
        bill(4, 30, 2, "2025-01-01", "2025-01-31", "electricity", "50", "kwh", "5", T1),
    ]
    # A late line of upload 1 with an unsupported unit rejects the whole upload.
    second = [bill(1, 10, 4, "2025-02-01", "2025-02-28", "gas", "7", "gallons", "1", T2),
              bill(4, 30, 3, "2025-02-01", "2025-02-28", "electricity", "60", "kwh", "6", T2)]
    # A correction of upload 2 and a repeated delivery of an earlier line.
    third = [bill(3, 20, 2, "2025-01-15", "2025-02-14", "electricity", "310", "kwh", "31", T3),
             bill(4, 30, 2, "2025-01-01", "2025-01-31", "electricity", "50", "kwh", "5", T1)]
    uploads = [upload(1, 10), upload(2, 20), upload(4, 30)]
    spark.createDataFrame(uploads, BILL_UPLOADS).write.parquet(uploads_path)
    store = StreamStore(f"{root}/state")

    def load_uploads(session):
        return session.read.parquet(uploads_path)

    _land(spark, landing, first, "a")
    _land(spark, landing, second, "b")
    run_bill_stream(spark, landing, load_uploads, store)
    after_two = {r["upload_id"] for r in current_fragments(spark, store).collect()}
    assert after_two == {2, 4}

    # The correction is registered, its line lands, and the stream restarts from its checkpoint.
    spark.createDataFrame([upload(3, 20, replaces=2)], BILL_UPLOADS).write.mode("append").parquet(uploads_path)
    _land(spark, landing, third, "c")
    run_bill_stream(spark, landing, load_uploads, store)

    streamed = current_fragments(spark, store)
    expected = _batch_fragments(spark, uploads_path, first + second + third)
    assert _sorted(streamed) == _sorted(expected)
    assert {r["upload_id"] for r in streamed.collect()} == {3, 4}

    settings = current_settings(spark.createDataFrame(
        [(30, T1, None, None, 0.001, None, "none", None, None)], AUDIT_SETTINGS))
    running = current_emissions(spark, store, settings)
    batch = emissions(expected, settings)
    assert _sorted(running) == _sorted(batch)
    totals = {r["building_id"]: r["electricity_kwh"] for r in running.collect()}
    assert totals == {20: 310.0, 30: 110.0}


def test_withdrawals_without_new_lines_and_very_large_usage(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, uploads_path = f"{root}/landing", f"{root}/uploads"
    # Made-up lines: first only a rejected upload, then a sound one and one with an absurd usage.
    bad = [bill(1, 10, 2, "2025-01-01", "2025-01-31", "gas", "7", "gallons", "1", T1)]
    good = [bill(2, 20, 2, "2025-01-01", "2025-01-31", "electricity", "1e40", "kwh", "1", T2),
            bill(3, 30, 2, "2025-01-01", "2025-01-31", "electricity", "60", "kwh", "6", T2)]
    last = [bill(5, 40, 2, "2025-01-01", "2025-01-31", "gas", "9", "therms", "6", T3)]
    spark.createDataFrame([upload(1, 10), upload(2, 20), upload(3, 30), upload(5, 40)], BILL_UPLOADS).write.parquet(uploads_path)
    store = StreamStore(f"{root}/state")
    settings = current_settings(spark.createDataFrame([], AUDIT_SETTINGS))

    def run():
        run_bill_stream(spark, landing, lambda session: session.read.parquet(uploads_path), store)
        return {r["building_id"]: (r["electricity_kwh"], r["gas_therms"]) for r in current_emissions(spark, store, settings).collect()}

    _land(spark, landing, bad, "a")
    assert run() == {} and current_fragments(spark, store).count() == 0
    _land(spark, landing, good, "b")
    assert run() == {20: (1e40, 0.0), 30: (60.0, 0.0)}
    # A correction of upload 3 is registered but has no lines; another building's line starts the next batch.
    spark.createDataFrame([upload(4, 30, replaces=3)], BILL_UPLOADS).write.mode("append").parquet(uploads_path)
    _land(spark, landing, last, "c")
    assert run() == {20: (1e40, 0.0), 40: (0.0, 9.0)}
    assert {r["upload_id"] for r in current_fragments(spark, store).collect()} == {2, 5}
    assert {r["upload_id"] for r in current_messages(spark, store).collect()} == {1, 2, 5}


def test_bill_table_is_one_file_or_a_folder(spark):
    uploads = [upload(1, 10), upload(2, 20)]
    lines = [bill(u, 10 * u, 2, "2025-01-01", "2025-01-31", "gas", "7", "therms", "1", T1) for u in (1, 2)]
    folder = write_tables(spark, bill_uploads=uploads)
    _land(spark, f"{folder}/utility_bills.parquet", lines[:1], "part-1")
    _land(spark, f"{folder}/utility_bills.parquet", lines[1:], "part-2")
    single = tempfile.mkdtemp(prefix="single-file-")
    spark.createDataFrame(uploads, BILL_UPLOADS).write.parquet(f"{single}/bill_uploads.parquet")
    _land(spark, single, lines, "utility_bills")
    for tables in (folder, single):
        assert {r["upload_id"] for r in stream_bill_fragments(spark, tables).collect()} == {1, 2}


def test_small_files_share_a_batch(spark):
    """Every batch has a fixed cost, so a table of many small files is not taken in one by one."""
    lines = [bill(u, u, 2, "2025-01-01", "2025-01-31", "gas", str(u), "therms", "5", T1) for u in range(1, 6)]
    tables = write_tables(spark, bill_uploads=[upload(u, u) for u in range(1, 6)])
    spark.createDataFrame(lines, UTILITY_BILLS).repartition(5, "upload_id").write.mode("overwrite").option("maxRecordsPerFile", 1).parquet(f"{tables}/utility_bills.parquet")
    store = _run(spark, tables)
    assert spark.read.parquet(store.lines).select("batch_id").distinct().count() == 1
    assert {r["upload_id"] for r in current_fragments(spark, store).collect()} == {1, 2, 3, 4, 5}
