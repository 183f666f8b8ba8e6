"""Bill validation, unit conversion and monthly proration.

Per upload: check the header, type every line, collect row errors, accept or
reject the upload as a whole, then convert accepted usage to kWh or therms
and split each bill into the calendar months it touches.  A rejected upload
never affects any other upload, even of the same building.

The bill lines are shuffled once, by upload, which is where an upload's lines are
judged together.  Everything else is a projection or a generator on them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.config import BILL_COLUMNS, CANONICAL_UNIT, UNIT_FACTORS, VALUE_COLUMNS
from meterlens.functions.columns import clean_label, parse_bill_date, parse_number, round_half_even
from meterlens.operators.ordering import with_group_positions
from meterlens.sources.bills import current_uploads, header_names, read_bills

SUPPORTED_UTILITIES = tuple(UNIT_FACTORS)

MESSAGE_COLUMNS = ["upload_id", "building_id", "seq", "level", "code", "row", "column_name", "message"]
ERROR_COLUMNS = ["upload_id", "building_id", "row", "column_name", "level", "code", "message"]


def _unit_factor_map() -> Column:
    pairs = [(F.lit(f"{u}|{unit}"), F.lit(f)) for u, units in UNIT_FACTORS.items() for unit, f in units.items()]
    return F.create_map(*chain.from_iterable(pairs))


def unit_factor(utility: Column, unit: Column) -> Column:
    """Factor to the canonical unit, null when the unit is not accepted for the utility."""
    return F.try_element_at(_unit_factor_map(), F.concat(utility, F.lit("|"), unit))


def canonical_unit(utility: Column) -> Column:
    out = None
    for u, unit in CANONICAL_UNIT.items():
        out = F.when(utility == u, unit) if out is None else out.when(utility == u, unit)
    return out


TYPED_COLUMNS = ["upload_id", "building_id", "source_row", *BILL_COLUMNS]


def typed_lines(lines: DataFrame) -> DataFrame:
    """Bill lines with their texts as dates, numbers and plain labels; other columns are unchanged."""
    return lines.withColumns({
        "billing_start": parse_bill_date("billing_start"),
        "billing_end": parse_bill_date("billing_end"),
        "utility_type": clean_label("utility_type"),
        "usage": parse_number("usage"),
        "usage_unit": clean_label("usage_unit"),
        "cost": parse_number("cost"),
    })


def parse_lines(read: DataFrame) -> DataFrame:
    """Every current line typed, with ``received_at`` and whether its upload's header is complete
    (``header_ok``) and the upload is ``accepted``: it also has no line with an error."""
    return judge_lines(typed_lines(read))


def judge_lines(typed: DataFrame) -> DataFrame:
    """Typed current lines with the decision on their upload (:func:`parse_lines`)."""
    typed = typed.select(*TYPED_COLUMNS, "received_at", "header_ok")
    faulty = reduce(or_, [condition for condition, *_ in _line_checks()])
    return typed.withColumn("accepted", F.col("header_ok") & ~F.bool_or(faulty).over(Window.partitionBy("upload_id")))


def coerce_bills(read: DataFrame) -> DataFrame:
    """Typed lines of uploads whose header carries every required column."""
    return parse_lines(read).where("header_ok").select(*TYPED_COLUMNS)


def missing_columns(uploads: DataFrame) -> DataFrame:
    """One error per required column absent from a current upload's header, numbered by name."""
    required = F.array(*[F.lit(c) for c in sorted(BILL_COLUMNS)])
    absent = F.filter(required, lambda c: ~F.array_contains(header_names(), c))
    return (current_uploads(uploads)
            .select("upload_id", "building_id", F.posexplode(absent).alias("pos", "column_name"))
            .select("upload_id", "building_id", (F.col("pos") + 1).cast("int").alias("seq"),
                    "column_name", F.lit("error").alias("level"),
                    F.lit("missing_required_column").alias("code"),
                    F.concat(F.lit("Missing required column: "), F.col("column_name")).alias("message")))


def _line_checks() -> list[tuple[Column, str, str, Column]]:
    """The faults a typed line can have, in order: condition (never null), column, code and message."""
    ut, unit = F.col("utility_type"), F.col("usage_unit")
    start, end = F.col("billing_start"), F.col("billing_end")
    supported = F.coalesce(ut.isin(*SUPPORTED_UTILITIES), F.lit(False))
    return [
        *[(F.col(c).isNull(), c, "invalid_value", F.lit(f"Invalid value for {c}")) for c in VALUE_COLUMNS],
        (start.isNotNull() & end.isNotNull() & (end < start), "billing_end", "invalid_billing_period",
         F.lit("billing_end must be on or after billing_start")),
        (~supported, "utility_type", "unsupported_utility_type",
         F.concat(F.lit("Unsupported utility_type: "), F.coalesce(ut, F.lit("<NA>")))),
        (supported & unit_factor(ut, unit).isNull(), "usage_unit", "unsupported_usage_unit",
         F.format_string("Unsupported usage_unit '%s' for utility_type '%s'", F.coalesce(unit, F.lit("<NA>")), ut)),
    ]


def line_errors(typed: DataFrame) -> DataFrame:
    """Row errors of typed lines, with ``check_order`` giving their order inside a line.

    Order inside a line: invalid values (billing_start, billing_end, usage,
    cost), the reversed period, the utility, then the unit; a line with an
    unsupported utility gets no unit check.
    """
    checks = [F.when(condition, F.struct(F.lit(i + 1).alias("check_order"), F.lit(column).alias("column_name"),
                                         F.lit(code).alias("code"), message.alias("message")))
              for i, (condition, column, code, message) in enumerate(_line_checks())]
    return typed.select("upload_id", "building_id", F.col("source_row").alias("row"),
                        F.inline(F.array_compact(F.array(*checks))))


def upload_errors(uploads: DataFrame, typed: DataFrame) -> DataFrame:
    """All errors of current uploads with their ordering keys (``block``, ``row``, ``check_order``)."""
    missing = missing_columns(uploads).select(
        "upload_id", "building_id", F.lit(1).alias("block"), F.lit(None).cast("int").alias("row"),
        F.col("seq").alias("check_order"), "column_name", "code", "message")
    rows = line_errors(typed).select(
        "upload_id", "building_id", F.lit(2).alias("block"), "row", "check_order",
        "column_name", "code", "message")
    return missing.unionByName(rows).withColumn("level", F.lit("error"))


def reject_invalid(uploads: DataFrame, read: DataFrame, errors: DataFrame) -> DataFrame:
    """Accept or reject each current upload; any error rejects all of its lines.

    ``read`` holds the current lines of current uploads (:func:`read_bills` or
    :func:`parse_lines` output).
    """
    line_counts = read.groupBy("upload_id").agg(F.count(F.lit(1)).alias("line_count"))
    error_counts = errors.groupBy("upload_id").agg(F.count(F.lit(1)).alias("error_count"))
    return (current_uploads(uploads).select("upload_id", "building_id")
            .join(line_counts, "upload_id", "left")
            .join(error_counts, "upload_id", "left")
            .select("upload_id", "building_id",
                    F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
                    F.coalesce("error_count", F.lit(0)).cast("long").alias("error_count"))
            .withColumn("accepted", F.col("error_count") == 0))


def message_log(uploads: DataFrame, errors: DataFrame, decisions: DataFrame) -> DataFrame:
    """Ordered log per upload: a source note, its errors, then a weather note if accepted."""
    current = decisions.select("upload_id", "building_id", "accepted")
    null_int, null_str = F.lit(None).cast("int"), F.lit(None).cast("string")
    source_note = current.select(
        "upload_id", "building_id", F.lit(0).alias("block"), null_int.alias("row"),
        F.lit(0).alias("check_order"), null_str.alias("column_name"), F.lit("data_source").alias("code"),
        F.lit("Using uploaded utility bill file.").alias("message"), F.lit("info").alias("level"))
    weather_note = current.where("accepted").select(
        "upload_id", "building_id", F.lit(3).alias("block"), null_int.alias("row"),
        F.lit(0).alias("check_order"), null_str.alias("column_name"), F.lit("weather_source").alias("code"),
        F.lit("Weather is taken from the building's supplied monthly weather.").alias("message"),
        F.lit("info").alias("level"))
    log = source_note.unionByName(errors).unionByName(weather_note)
    ordered = with_group_positions(log, ["upload_id"], ["block", "row", "check_order", "column_name"], "pos")
    return ordered.select(
        "upload_id", "building_id", (F.col("pos") + 1).cast("int").alias("seq"), "level", "code",
        "row", "column_name", "message")


def normalized_usage(utility: Column, usage: Column, unit: Column) -> Column:
    return usage * unit_factor(utility, unit)


def normalize_units(typed: DataFrame) -> DataFrame:
    """Usage converted to kWh or therms for lines with a supported utility, unit and usage."""
    factor = unit_factor(F.col("utility_type"), F.col("usage_unit"))
    return (typed.where(factor.isNotNull() & F.col("usage").isNotNull())
            .select("upload_id", "source_row", "utility_type",
                    (F.col("usage") * factor).alias("usage"),
                    canonical_unit(F.col("utility_type")).alias("usage_unit")))


def _month_pieces(start: Column, end: Column) -> Column:
    """First days of every calendar month from ``start``'s to ``end``'s."""
    return F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))


def split_periods(typed: DataFrame) -> DataFrame:
    """One row per calendar month a valid period touches, with clipped bounds and day count."""
    valid = typed.where(F.col("billing_start").isNotNull() & F.col("billing_end").isNotNull()
                        & (F.col("billing_end") >= F.col("billing_start")))
    pieces = valid.select("upload_id", "source_row", "billing_start", "billing_end",
                          F.explode(_month_pieces(F.col("billing_start"), F.col("billing_end"))).alias("m"))
    return _clip(pieces).select("upload_id", "source_row", "billing_month",
                                "billing_start", "billing_end", "days")


def _clip(pieces: DataFrame) -> DataFrame:
    start = F.greatest(F.col("billing_start"), F.col("m"))
    end = F.least(F.col("billing_end"), F.last_day(F.col("m")))
    return (pieces
            .withColumn("total_days", F.datediff("billing_end", "billing_start") + 1)
            .withColumn("billing_month", F.date_format("m", "yyyy-MM"))
            .withColumn("billing_start", start)
            .withColumn("billing_end", end)
            .withColumn("days", (F.datediff(end, start) + 1).cast("int"))
            .drop("m"))


def fragments(accepted_lines: DataFrame) -> DataFrame:
    """Fragments of accepted lines: converted usage and cost prorated by day share, 6 places."""
    converted = accepted_lines.select(
        "building_id", "upload_id", "source_row", "billing_start", "billing_end", "utility_type",
        normalized_usage(F.col("utility_type"), F.col("usage"), F.col("usage_unit")).alias("usage"),
        canonical_unit(F.col("utility_type")).alias("usage_unit"),
        "cost",
        F.explode(_month_pieces(F.col("billing_start"), F.col("billing_end"))).alias("m"))
    share = F.col("days") / F.col("total_days")
    return (_clip(converted)
            .select("building_id", "upload_id", "source_row", "billing_month", "billing_start",
                    "billing_end", "utility_type",
                    round_half_even(F.col("usage") * share, 6).alias("usage"),
                    "usage_unit",
                    round_half_even(F.col("cost") * share, 6).alias("cost"),
                    "days"))


@dataclass(frozen=True)
class Ingestion:
    """Outputs of bill ingestion: typed lines, errors, upload decisions, messages and fragments."""

    read: DataFrame
    typed: DataFrame
    errors: DataFrame
    decisions: DataFrame
    accepted_lines: DataFrame
    fragments: DataFrame

    def messages(self, uploads: DataFrame) -> DataFrame:
        return message_log(uploads, self.errors, self.decisions)


def ingest(uploads: DataFrame, lines: DataFrame, keep=None) -> Ingestion:
    """Validate current uploads and split the lines of accepted ones into monthly fragments.

    ``keep`` may write the parsed lines once (they feed both the error checks
    and the fragments) and return the written table.
    """
    read = read_bills(uploads, lines)
    # Typed before the shuffle, which then moves fewer bytes; a missing column is null in either order.
    parsed = judge_lines(read_bills(uploads, typed_lines(lines)))
    if keep is not None:
        parsed = keep("parsed_lines", parsed)
    typed = parsed.where("header_ok").select(*TYPED_COLUMNS)
    errors = upload_errors(uploads, typed)
    decisions = reject_invalid(uploads, parsed, errors)
    accepted_lines = parsed.where("accepted").select(*TYPED_COLUMNS, "received_at")
    return Ingestion(read, typed, errors, decisions, accepted_lines, fragments(accepted_lines))


def prorate_monthly(ingestion: Ingestion) -> DataFrame:
    """Usage and cost of each accepted bill shared across its month pieces."""
    return ingestion.fragments.select("upload_id", "source_row", "billing_month", "usage", "cost")


def billing_span(ingestion: Ingestion) -> DataFrame:
    """Earliest start and latest end of each building's accepted bills."""
    return ingestion.accepted_lines.groupBy("building_id").agg(
        F.min("billing_start").alias("start_date"), F.max("billing_end").alias("end_date"))


def fragment_columns() -> list[str]:
    return ["building_id", "upload_id", "source_row", "billing_month", "billing_start", "billing_end",
            "utility_type", "usage", "usage_unit", "cost"]


def error_view(errors: DataFrame, code: str) -> DataFrame:
    """Errors of one code in the flat layout of the error tables."""
    return errors.where(F.col("code") == code).select(*ERROR_COLUMNS)


__all__ = [
    "BILL_COLUMNS", "Ingestion", "billing_span", "coerce_bills", "error_view", "fragment_columns",
    "fragments", "ingest", "line_errors", "message_log", "missing_columns", "normalize_units",
    "prorate_monthly", "reject_invalid", "split_periods", "upload_errors",
]
