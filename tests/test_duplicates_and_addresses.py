"""Repeated bills and similar addresses against comparisons of all pairs, on made-up rows."""

import datetime as dt
import random

from conftest import bill, upload, write_tables
from meterlens.plans.jobs import duplicate_invoices

DAY = dt.timedelta(days=1)


def test_duplicate_invoices_read_the_bill_lines_once(spark):
    lines = [bill(u, 1, 2, "2025-01-01", "2025-01-31", "gas", usage, "therms", "5") for u, usage in ((1, "100"), (2, "100.2"), (3, "90"))]
    found = duplicate_invoices(spark, write_tables(spark, bill_uploads=[upload(u, 1) for u in (1, 2, 3)], utility_bills=lines))
    assert [(r.upload_id, r.original_upload_id) for r in found.collect()] == [(2, 1)]
    assert not any("utility_bills" in f for f in found.inputFiles())


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
