"""Weather for buildings that no single stored answer at their own coordinates covers.

Either several answers for the same coordinates are stitched together day by day, or the
nearest answer that covers the billing span stands in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.columns import iso_date
from meterlens.operators.weather import cdd, hdd
from meterlens.session import fresh_path
from meterlens.sources.responses import days_of, parsed_archive

POINT = ["latitude", "longitude"]
SPAN = [*POINT, "start_date", "end_date"]
EARTH_KM = 6371.0
FIRST_CELL = 0.05  # degrees
GROWTH = 4


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def located_spans(span: DataFrame, queries: DataFrame, locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each billed building's coordinates and billing span, and the buildings without a geocoder hit."""
    billed = span.join(queries, "building_id").select("building_id", "location_query", "start_date", "end_date")
    hits = locations.where("found AND latitude IS NOT NULL AND longitude IS NOT NULL").select("location_query", *POINT)
    located = billed.join(hits, "location_query")
    missed = billed.join(hits, "location_query", "left_anti").select(
        "building_id", "location_query", F.lit("error").alias("level"), F.lit("location_not_found").alias("code"))
    return located.select("building_id", *SPAN), missed


def stitched_weather(located: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Monthly weather over each building's span from all answers for its coordinates, and the days none covers.

    A day's temperature is that of the latest fetched answer that knows one; on a tie of the
    highest ``response_id``, then the earliest place in it.  Days are settled once per coordinates.
    Whole months are summed once, too; only the first and last month of a span read single days.
    Uncovered days come as runs (``from_date`` to ``to_date``) per building.
    """
    spans = _written(located.select(*SPAN).distinct(), "weather-spans")
    answers = parsed_archive(responses.join(spans.select(*POINT).distinct(), POINT, "left_semi")).where("usable")
    read = answers.select(*POINT, "fetched_at", "response_id", F.posexplode(F.arrays_zip(F.col("times").alias("time"), F.col("temps").alias("temp"))).alias("place", "day"))
    read = read.select(*POINT, iso_date("day.time").alias("day"), F.nanvl("day.temp", F.lit(None).cast("double")).alias("temp"), F.struct("fetched_at", "response_id", -F.col("place")).alias("order"))
    days = _written(read.where("day IS NOT NULL AND temp IS NOT NULL").groupBy(*POINT, "day").agg(F.max_by("temp", "order").alias("temp")), "stitched-days")

    month = F.explode(F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH")))
    pieces = spans.select(*SPAN, month.alias("month")).select(
        *SPAN, "month", F.greatest("start_date", "month").alias("from"), F.least("end_date", F.last_day("month")).alias("to"))
    pieces = pieces.withColumn("days", (F.datediff("to", "from") + 1).cast("bigint"))
    whole = F.col("days") == F.day(F.last_day("month"))
    dated = days.withColumn("month", F.trunc("day", "month"))
    sums = [F.count("temp").alias("covered_days"), F.avg("temp").alias("avg_temp")]
    key = [*POINT, "month"]
    full = pieces.where(whole).join(dated.groupBy(*key).agg(*sums), key, "left")
    part = pieces.where(~whole).join(dated, key, "left").withColumn("temp", F.when(F.col("day").between(F.col("from"), F.col("to")), F.col("temp")))
    part = part.groupBy(*pieces.columns).agg(*sums)
    monthly = _written(full.unionByName(part.select(full.columns)).withColumn("covered_days", F.coalesce("covered_days", F.lit(0))), "stitched-months")
    t = F.col("avg_temp")
    months = located.join(monthly, SPAN).select(
        "building_id", F.date_format("month", "yyyy-MM").alias("billing_month"), "days", "covered_days", "avg_temp", hdd(t).alias("hdd"), cdd(t).alias("cdd"))

    open_days = monthly.where("covered_days < days").select(*SPAN, F.explode(F.sequence("from", "to")).alias("day")).join(days, [*POINT, "day"], "left_anti")
    run = F.date_sub("day", F.row_number().over(Window.partitionBy(*SPAN).orderBy("day")))
    runs = open_days.withColumn("run", run).groupBy(*SPAN, "run").agg(F.min("day").alias("from_date"), F.max("day").alias("to_date"))
    return months, located.join(runs, SPAN).select("building_id", *POINT, "from_date", "to_date")


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance, also across the 180° meridian."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    h = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_answers(wanted: DataFrame, answers: DataFrame, first_cell: float = FIRST_CELL) -> DataFrame:
    """The nearest answer that covers each wanted span, with its distance.

    ``wanted`` has distinct coordinates and spans (dates), ``answers`` has ``response_id``,
    ``fetched_at``, coordinates and the dates ``a_start`` and ``a_end``.  Each span looks at the
    cells around its own.  It is settled if the nearest answer found there is nearer than anything
    outside can be; the others look again in cells ``GROWTH`` times as large, in the end at all
    answers.  On equal distances the latest fetched answer wins, then the highest ``response_id``.
    """
    settled, cell = None, first_cell
    open_ = _written(wanted, "open-spans")
    while not open_.isEmpty():
        everywhere = cell >= 90
        around = max(int(360 // cell), 1)  # the last cell before the 180° meridian may be larger
        row = lambda lat: F.floor((lat + 90) / cell).cast("int")
        column = lambda lon: F.least(F.floor(F.pmod(lon + 180, F.lit(360.0)) / cell), F.lit(around - 1)).cast("int")
        steps = F.array(*[F.lit(i) for i in ([0] if everywhere else [-1, 0, 1])])
        looks = open_.select(*SPAN, F.explode(steps).alias("up"), row(F.col("latitude")).alias("row"), column(F.col("longitude")).alias("column")).select(
            *SPAN, (F.lit(0) if everywhere else F.col("row") + F.col("up")).alias("row"), "column", F.explode(steps).alias("right"))
        looks = looks.select(*SPAN, "row", (F.lit(0) if everywhere else F.pmod(F.col("column") + F.col("right"), F.lit(around))).alias("column")).distinct()
        placed = answers.select(
            "response_id", "fetched_at", "a_start", "a_end", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
            (F.lit(0) if everywhere else row(F.col("latitude"))).alias("row"), (F.lit(0) if everywhere else column(F.col("longitude"))).alias("column"))
        met = looks.join(placed, ["row", "column"]).where("a_start <= start_date AND a_end >= end_date")
        met = met.withColumn("distance_km", distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")))
        best = met.groupBy(*SPAN).agg(F.min_by(F.struct("response_id", "distance_km"), F.struct(
            "distance_km", -F.unix_micros("fetched_at"), -F.col("response_id"))).alias("best")).select(*SPAN, "best.*")
        if not everywhere:
            # Whatever lies outside is at least one cell away to the north or south, or beyond a meridian one cell away.
            sideways = F.asin(F.cos(F.radians("latitude")) * F.sin(F.radians(F.lit(cell))))
            best = best.where(F.col("distance_km") < EARTH_KM * F.least(F.radians(F.lit(cell)), sideways) * (1 - 1e-9))
        best = _written(best, "nearest-answers")
        settled = best if settled is None else settled.unionByName(best)
        if everywhere:
            break
        open_ = _written(open_.join(best, SPAN, "left_anti"), "open-spans")
        cell *= GROWTH
    return settled if settled is not None else wanted.select(*SPAN, F.lit(0).cast("bigint").alias("response_id"), F.lit(0.0).alias("distance_km"))


def nearest_weather(located: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Monthly weather from the nearest usable answer, for buildings without one at their own coordinates.

    Returns the monthly rows, and the buildings that no answer anywhere can serve.
    """
    answers = parsed_archive(responses).where("usable")
    narrow = _written(answers.select("response_id", "fetched_at", *POINT, iso_date("start_date").alias("a_start"), iso_date("end_date").alias("a_end")).where(
        "latitude IS NOT NULL AND longitude IS NOT NULL"), "usable-answers")
    spans = located.select(*SPAN).distinct()
    served = spans.join(narrow.select(*POINT, "a_start", "a_end").distinct(), POINT).where("a_start <= start_date AND a_end >= end_date").select(*SPAN).distinct()
    wanted = _written(spans.join(served, SPAN, "left_anti"), "unserved-spans")
    chosen = _written(nearest_answers(wanted, narrow), "chosen-answers")
    days = days_of(answers.select("response_id", "usable", "times", "temps").hint("merge").join(chosen, "response_id"), [*SPAN, "response_id", "distance_km"])
    inside = days.where(F.nanvl("avg_temp", F.lit(None).cast("double")).isNotNull() & F.col("obs_date").between(F.col("start_date"), F.col("end_date")))
    monthly = inside.groupBy(*SPAN, "response_id", "distance_km", F.date_format("obs_date", "yyyy-MM").alias("billing_month")).agg(F.avg("avg_temp").alias("avg_temp"))
    t = F.col("avg_temp")
    months = located.join(monthly, SPAN).select("building_id", "billing_month", "response_id", "distance_km", "avg_temp", hdd(t).alias("hdd"), cdd(t).alias("cdd"))
    without = located.join(wanted, SPAN, "left_semi").join(chosen, SPAN, "left_anti").select(
        "building_id", *SPAN, F.lit("error").alias("level"), F.lit("weather_unavailable").alias("code"))
    return months, without
