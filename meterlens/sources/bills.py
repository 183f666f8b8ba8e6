"""Current bill uploads and lines, with corrections applied as an upsert by upload.

A correction names the upload it replaces; the replaced upload and all of its
lines drop out, so along a chain of corrections only the last stays current.
Lines delivered twice are exact copies and count once.  Both steps are
set-based (an anti join and a keyed de-duplication), so a rerun on the same
input returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.config import BILL_COLUMNS
from meterlens.functions.columns import strip_ws

LINE_COLUMNS = ["upload_id", "building_id", "source_row", *BILL_COLUMNS, "received_at"]


def superseded_uploads(uploads: DataFrame) -> DataFrame:
    """Upload ids named by some correction."""
    return (uploads.where(F.col("replaces_upload_id").isNotNull())
            .select(F.col("replaces_upload_id").alias("upload_id")).distinct())


def current_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads that no correction replaces."""
    return uploads.join(superseded_uploads(uploads), "upload_id", "left_anti")


def current_bills(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of uploads that are not superseded, one row per (upload_id, source_row), raw text."""
    return (lines.join(superseded_uploads(uploads), "upload_id", "left_anti")
            .dropDuplicates(["upload_id", "source_row"])
            .select(*LINE_COLUMNS))


def header_names(header: str = "header"):
    """The header's column names, split on commas and stripped."""
    return F.transform(F.split(F.col(header), ","), lambda name: strip_ws(name))


def header_ok(header: str = "header"):
    """True when the header names all required bill columns (exact case)."""
    names = header_names(header)
    checks = [F.array_contains(names, c) for c in BILL_COLUMNS]
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return ok


def read_bills(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Current lines joined to their upload's file facts; columns absent from the header are null.

    Lines are shuffled once, by upload: repeated deliveries of a line meet there, and the join
    to the uploads needs no other order.  It also leaves out the lines of replaced uploads.
    The first delivery counts, found by number, as ``dropDuplicates`` handles rows of text slowly.
    """
    files = current_uploads(uploads).select(
        "upload_id", "file_name", "uploaded_at",
        header_ok().alias("header_ok"), header_names().alias("_names"))
    delivery = F.row_number().over(Window.partitionBy("upload_id", "source_row").orderBy("received_at"))
    once = lines.repartition("upload_id").withColumn("_delivery", delivery).where("_delivery = 1")
    joined = once.join(files, "upload_id")
    return joined.select(
        "upload_id", "building_id", "source_row", "received_at", "file_name", "uploaded_at", "header_ok",
        *[F.when(F.array_contains("_names", c), F.col(c)).alias(c) for c in BILL_COLUMNS])
