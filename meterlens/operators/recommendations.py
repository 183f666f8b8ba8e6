"""Recommendations: match findings to catalog templates, score, rank and explain them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.config import CATALOG, CATEGORY_WEIGHTS, DIFFICULTY_POINTS, GRADE_POINTS
from meterlens.functions.columns import round_half_even

CATALOG_SCHEMA = (
    "finding_code string, recommendation_code string, title string, category string, difficulty string, "
    "base_score double, usd_low double, usd_high double, tco2e_low double, tco2e_high double, "
    "why_it_matters string, payback_note string")


def catalog(spark: SparkSession) -> DataFrame:
    """The built-in template catalog as a table; any table with these columns can replace it."""
    rows = [(t.finding_code, t.recommendation_code, t.title, t.category, t.difficulty, float(t.base_score),
             float(t.usd_low), float(t.usd_high), float(t.tco2e_low), float(t.tco2e_high),
             t.why_it_matters, t.payback_note) for t in CATALOG]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def match_recommendations(findings: DataFrame, templates: DataFrame) -> DataFrame:
    """Each finding expanded into its code's templates; unknown codes give nothing."""
    return (findings.drop("title", "description")
            .join(templates.withColumnRenamed("finding_code", "code"), "code")
            .select("building_id", F.col("code").alias("source_diagnostic_code"), "recommendation_code",
                    "title", "category", "difficulty", "base_score", "severity", "confidence", "evidence"))


def _points(table: dict, col: str) -> Column:
    out = None
    for label, value in table.items():
        out = F.when(F.col(col) == label, F.lit(float(value))) if out is None else out.when(F.col(col) == label, F.lit(float(value)))
    return out.otherwise(F.raise_error(F.concat(F.lit(f"unknown {col}: "), F.coalesce(F.col(col), F.lit("null")))))


def score_recommendations(matched: DataFrame) -> DataFrame:
    """Ranking score = base x severity x confidence x difficulty x category / 6, 3 places."""
    raw = (F.col("base_score") * _points(GRADE_POINTS, "severity") * _points(GRADE_POINTS, "confidence")
           * _points(DIFFICULTY_POINTS, "difficulty") * _points(CATEGORY_WEIGHTS, "category") / 6)
    return matched.withColumn("ranking_score", round_half_even(raw, 3))


def rank_recommendations(scored: DataFrame) -> DataFrame:
    """Rank per building by score, then lower-cased title, action code and finding code.

    A building has at most one finding per rule and a fixed number of
    templates per finding, so each window partition is small and bounded.
    """
    w = Window.partitionBy("building_id").orderBy(
        F.col("ranking_score").desc(), F.lower("title"), "recommendation_code", "source_diagnostic_code")
    return scored.withColumn("rank", F.row_number().over(w).cast("int"))


def recommendation_details(ranked: DataFrame, templates: DataFrame) -> DataFrame:
    """What each ranked recommendation involves: effort, reason, savings, carbon reduction and payback."""
    facts = templates.select(F.col("finding_code").alias("source_diagnostic_code"), "recommendation_code", "usd_low", "usd_high",
                             F.col("tco2e_low").alias("carbon_low"), F.col("tco2e_high").alias("carbon_high"),
                             F.col("why_it_matters").alias("reason"), "payback_note")
    return ranked.join(facts, ["source_diagnostic_code", "recommendation_code"]).select(
        "building_id", "rank", "recommendation_code", "title", "category", "difficulty", "confidence",
        "usd_low", "usd_high", "carbon_low", "carbon_high", "reason", "payback_note")


def trace_lines() -> Column:
    """Explanation lines of a recommendation row: the finding, its grades, then its evidence."""
    return F.concat(
        F.array(F.concat(F.lit("Diagnostic code: "), F.col("source_diagnostic_code")),
                F.concat(F.lit("Diagnostic severity: "), F.col("severity")),
                F.concat(F.lit("Diagnostic confidence: "), F.col("confidence"))),
        F.transform(F.col("evidence"), lambda e: F.concat(F.lit("Evidence - "), e["key"], F.lit(": "), e["text"])))


def audit_trace(ranked: DataFrame) -> DataFrame:
    """One row per explanation line of each ranked recommendation."""
    return ranked.select("building_id", "recommendation_code", "rank",
                         F.posexplode(trace_lines()).alias("pos", "line")).select(
        "building_id", "recommendation_code", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "rank")
