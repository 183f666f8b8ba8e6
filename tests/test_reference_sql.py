"""Jobs against their DuckDB reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from meterlens.plans import jobs
from meterlens.plans.reference_sql import REFERENCE_SQL
from meterlens.sources.tables import SCHEMAS


def _normal(value):
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if hasattr(value, "to_pydatetime"):
        value = value.to_pydatetime()
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        value = value.replace(tzinfo=None)
    return value


def _rows(frame, columns):
    out = []
    for rec in frame[columns].itertuples(index=False):
        out.append(tuple(_normal(v) if v is not None and not (isinstance(v, float) and math.isnan(v)) else None
                         for v in rec))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables}/{table}.parquet')")
    expected = con.execute(REFERENCE_SQL[name]).df()
    got = getattr(jobs, name)(spark, tables).toPandas()
    assert list(got.columns) == list(expected.columns)
    assert _rows(got, list(got.columns)) == _rows(expected, list(got.columns))
