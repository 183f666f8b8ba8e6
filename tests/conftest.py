"""Shared fixtures: one local Spark session and helpers to build small input tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from meterlens.session import build_session
from meterlens.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="meterlens-test-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


TS = dt.datetime(2025, 6, 1, 12, 0, 0)

HEADER = "billing_start,billing_end,utility_type,usage,usage_unit,cost"


def write_tables(spark, **tables) -> str:
    """Write small input tables (lists of tuples in schema order) to a fresh folder and return it."""
    folder = tempfile.mkdtemp(prefix="meterlens-tables-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def bill(upload_id, building_id, source_row, start, end, utility, usage, unit, cost, received=TS):
    """One raw bill line as it arrives: every value is text."""
    return (upload_id, building_id, source_row, start, end, utility, usage, unit, cost, received)


def upload(upload_id, building_id, header=HEADER, replaces=None, file_name="bills.csv", uploaded=TS):
    return (upload_id, building_id, file_name, header, uploaded, replaces)


def building(building_id, area=25000.0, name="Test Building", btype="Office", address="1 Test St",
             year=1990, location=1):
    return (building_id, name, btype, address, area, year, location)
