"""What bills cover and which buildings can be audited: gaps and overlaps, and audit outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.operators.bills import SUPPORTED_UTILITIES

OUTCOME_NOTES = {
    "invalid_area": "No results are available: the building's floor area is not above zero.",
    "rejected_bills": "No results are available: its bill uploads failed validation.",
    "no_bills": "No results are available: no bills have been received.",
}


def billing_gaps(typed: DataFrame) -> DataFrame:
    """Runs of days per building and fuel that no bill line covers, or that several cover.

    Lines become steps at the days where coverage changes.  These are summed per day first, so a
    building's window holds one row per calendar day at most, however many bills it has.
    """
    start, end = F.col("billing_start"), F.col("billing_end")
    steps = typed.where(F.col("utility_type").isin(*SUPPORTED_UTILITIES) & (end >= start)).select(
        "building_id", "utility_type",
        F.inline(F.array(F.struct(start.alias("day"), F.lit(1).alias("step")), F.struct((F.date_add(end, 1)).alias("day"), F.lit(-1).alias("step")))))
    keys = ["building_id", "utility_type"]
    days = steps.groupBy(*keys, "day").agg(F.sum("step").alias("step"))
    in_order = Window.partitionBy(*keys).orderBy("day")
    spans = days.select(*keys, "day", F.sum("step").over(in_order).alias("bills"), F.lead("day").over(in_order).alias("until"))
    kind = F.when(F.col("bills") == 0, "gap").when(F.col("bills") > 1, "overlap").otherwise("single")
    spans = spans.where(F.col("until").isNotNull()).withColumn("kind", kind)
    begins = F.coalesce(F.col("kind") != F.lag("kind").over(in_order), F.lit(True)).cast("int")
    runs = spans.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_order)).where("kind <> 'single'")
    return runs.groupBy(*keys, "run", "kind").agg(
        F.min("day").alias("start_date"), F.date_sub(F.max("until"), 1).alias("end_date"), F.max("bills").alias("most_bills")).select(
        *keys, "start_date", "end_date", "kind", (F.datediff("end_date", "start_date") + 1).cast("bigint").alias("days"), "most_bills")


def audit_outcomes(defaults: DataFrame, fragments: DataFrame, decisions: DataFrame, errors: DataFrame) -> DataFrame:
    """Per building: whether it can be audited, else what stands in the way, with its uploads and errors."""
    billed = fragments.select("building_id").distinct().withColumn("billed", F.lit(True))
    uploads = decisions.groupBy("building_id").agg(F.count(F.lit(1)).alias("uploads"), F.count_if(~F.col("accepted")).alias("rejected_uploads"))
    codes = errors.groupBy("building_id", "code").agg(F.count(F.lit(1)).alias("n"))
    codes = codes.groupBy("building_id").agg(F.sum("n").alias("error_count"), F.min(F.struct((-F.col("n")).alias("n"), "code")).alias("main"))
    joined = defaults.select("building_id", "floor_area_sqft")
    for part in (billed, uploads, codes):
        joined = joined.join(part, "building_id", "left")
    outcome = (F.when(F.col("billed") & (F.col("floor_area_sqft") > 0), "audited").when(F.col("billed"), "invalid_area")
               .when(F.col("rejected_uploads") > 0, "rejected_bills").otherwise("no_bills"))
    note = None
    for name, text in OUTCOME_NOTES.items():
        note = F.when(F.col("outcome") == name, text) if note is None else note.when(F.col("outcome") == name, text)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return joined.withColumn("outcome", outcome).select(
        "building_id", "outcome", count("uploads"), count("rejected_uploads"), count("error_count"),
        F.col("main.code").alias("main_error_code"), note.alias("note"))
