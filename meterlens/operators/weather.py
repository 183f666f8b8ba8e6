"""Monthly weather: supplied tables, stored daily answers, degree days and joins to fragments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.config import DEGREE_DAY_BASE_F
from meterlens.functions.columns import iso_date, month_key_of
from meterlens.sources.responses import days_of, parsed_archive


def hdd(temp: Column, base: float = DEGREE_DAY_BASE_F) -> Column:
    """Heating degrees below the base temperature; null temperature gives null."""
    return F.when(temp.isNotNull(), F.greatest(F.lit(base) - temp, F.lit(0.0)))


def cdd(temp: Column, base: float = DEGREE_DAY_BASE_F) -> Column:
    """Cooling degrees above the base temperature; null temperature gives null."""
    return F.when(temp.isNotNull(), F.greatest(temp - F.lit(base), F.lit(0.0)))


def degree_days(weather: DataFrame, base: float = DEGREE_DAY_BASE_F) -> DataFrame:
    """HDD and CDD per supplied month with a temperature (degrees of the monthly mean from ``base``)."""
    t = F.col("avg_temp")
    return weather.where(t.isNotNull()).select(
        "location_id", "year", "month", "avg_temp", hdd(t, base).alias("hdd"), cdd(t, base).alias("cdd"))


def normalize_weather(weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated supplied weather with month key and degree days, and the rejected locations.

    A location with any month outside 1..12 is rejected whole.  Repeated months
    are kept: they multiply fragment rows downstream, as the audit intends.
    A temperature that is not a number counts as missing.
    """
    bad = (weather.where(~F.col("month").between(1, 12))
           .groupBy("location_id").agg(F.count(F.lit(1)).alias("bad_rows")))
    good = weather.join(bad.select("location_id"), "location_id", "left_anti")
    t = F.nanvl("avg_temp", F.lit(None).cast("double"))
    normalized = good.select(
        "location_id", month_key_of("year", "month").alias("billing_month"), "year", "month", t.alias("avg_temp"),
        hdd(t).alias("hdd"), cdd(t).alias("cdd"))
    errors = bad.select("location_id", F.lit("error").alias("level"), F.lit("invalid_weather_month").alias("code"),
                        F.format_string("Location %d has %d rows with a month outside 1..12",
                                        F.col("location_id"), F.col("bad_rows")).alias("message"))
    return normalized, errors


def read_monthly_weather(buildings: DataFrame, weather: DataFrame) -> DataFrame:
    """Supplied monthly weather seen by each building through its location, rows as given."""
    return (buildings.where(F.col("location_id").isNotNull()).select("building_id", "location_id")
            .join(weather, "location_id")
            .select("building_id", "location_id", "year", "month", "avg_temp"))


def attach_weather(fragments: DataFrame, buildings: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join of fragments to normalised weather on the building's location and month.

    A month with k weather rows yields k rows per fragment; no match yields one
    row with null weather.  Fragments of unknown buildings keep null weather.
    """
    located = fragments.join(buildings.select("building_id", "location_id"), "building_id", "left")
    w = weather.select("location_id", "billing_month", "avg_temp", "hdd", "cdd")
    return located.join(w, ["location_id", "billing_month"], "left")


def building_requests(fragments: DataFrame, queries: DataFrame, span: DataFrame) -> DataFrame:
    """One daily-weather request per building with fragments: query text and billing window."""
    has_fragments = fragments.select("building_id").distinct()
    return (has_fragments.join(span, "building_id").join(queries, "building_id")
            .select("building_id", "location_query",
                    F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
                    F.date_format("end_date", "yyyy-MM-dd").alias("end_date"))
            .withColumn("request_key", request_key()))


def request_key() -> Column:
    """First 20 hex digits of SHA-256 over ``query|start|end``."""
    text = F.concat_ws("|", F.col("location_query"), F.col("start_date"), F.col("end_date"))
    return F.substring(F.sha2(text, 256), 1, 20)


def missing_requests(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Distinct requests whose exact window has no stored answer holding a ``daily`` object."""
    answered = (parsed_archive(archive).where("has_daily")
                .select("location_query", "start_date", "end_date").distinct())
    keys = ["request_key", "location_query", "start_date", "end_date"]
    return (requests.join(answered, ["location_query", "start_date", "end_date"], "left_anti")
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("building_count")))


def archive_weather_months(requests: DataFrame, archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Monthly temperature and degree days per building from the stored answer covering its window.

    Work is done once per distinct request, not per building: many buildings
    share a ZIP code and a billing window.  The covering answer is the latest
    usable fetch of the same query whose window contains the request's.  It is
    chosen on narrow columns; only chosen answers are unpacked into days.
    Returns the monthly rows and the buildings without usable weather.
    """
    distinct = requests.select("request_key", "location_query", "start_date", "end_date").distinct()
    stored = parsed_archive(archive).where("usable").select(
        "location_query", F.col("start_date").alias("a_start"), F.col("end_date").alias("a_end"), "fetched_at", "usable", "times", "temps")
    answer = ["location_query", "fetched_at", "a_start", "a_end"]
    covering = (distinct.join(stored.select(*answer), "location_query")
                .where((iso_date("a_start") <= iso_date("start_date")) & (iso_date("a_end") >= iso_date("end_date"))))
    chosen = (covering.groupBy("request_key", "start_date", "end_date", "location_query")
              .agg(F.max(F.struct(*answer[1:])).alias("a")).select("request_key", "start_date", "end_date", "location_query", "a.*"))
    # Unpacked answers are many times their stored size, so they are not for broadcasting.
    best = stored.dropDuplicates(answer).hint("merge").join(chosen, answer)
    days = days_of(best, ["request_key", "start_date", "end_date"])
    inside = days.where(F.col("avg_temp").isNotNull()
                        & (F.col("obs_date") >= iso_date("start_date"))
                        & (F.col("obs_date") <= iso_date("end_date")))
    monthly = (inside.groupBy("request_key", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
               .agg(F.avg("avg_temp").alias("avg_temp")))
    t = F.col("avg_temp")
    per_building = (requests.select("building_id", "request_key").join(monthly, "request_key")
                    .select("building_id", month_key_of("year", "month").alias("billing_month"),
                            "year", "month", "avg_temp", hdd(t).alias("hdd"), cdd(t).alias("cdd")))
    without = (requests.join(per_building.select("building_id").distinct(), "building_id", "left_anti")
               .select("building_id", "location_query", "start_date", "end_date",
                       F.lit("warning").alias("level"), F.lit("weather_unavailable").alias("code")))
    return per_building, without


def building_location_weather(requests: DataFrame, locations: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Monthly weather per building from stored answers for the coordinates its query resolved to.

    ``requests`` has a query and a billing window per building.  The answer of a window is the
    latest usable one for exactly these coordinates that covers it.  It is chosen on narrow
    columns; only chosen answers are unpacked, once per distinct window.  Returns the monthly
    rows, and the buildings without any with the reason.
    """
    hits = locations.where("found").select("location_query", "latitude", "longitude")
    located = requests.select("building_id", "location_query", "start_date", "end_date").join(hits, "location_query", "left")
    window = ["latitude", "longitude", "start_date", "end_date"]
    answers = parsed_archive(responses).where("usable")
    narrow = answers.select("latitude", "longitude", "response_id", "fetched_at", iso_date("start_date").alias("a_start"), iso_date("end_date").alias("a_end"))
    chosen = (located.select(*window).distinct().join(narrow, ["latitude", "longitude"])
              .where((F.col("a_start") <= iso_date("start_date")) & (F.col("a_end") >= iso_date("end_date")))
              .groupBy(*window).agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id")))
    # Unpacked answers are many times their stored size, so they are not for broadcasting.
    days = days_of(answers.select("response_id", "usable", "times", "temps").hint("merge").join(chosen, "response_id"), window)
    inside = days.where(F.col("avg_temp").isNotNull() & F.col("obs_date").between(iso_date("start_date"), iso_date("end_date")))
    monthly = inside.groupBy(*window, F.date_format("obs_date", "yyyy-MM").alias("billing_month")).agg(F.avg("avg_temp").alias("avg_temp"))
    t = F.col("avg_temp")
    months = located.join(monthly, window).select("building_id", "billing_month", "latitude", "longitude", "avg_temp", hdd(t).alias("hdd"), cdd(t).alias("cdd"))
    code = F.when(F.col("latitude").isNull(), "location_not_found").otherwise("weather_unavailable")
    without = located.join(months.select("building_id").distinct(), "building_id", "left_anti").select(
        "building_id", "location_query", "start_date", "end_date", F.lit("error").alias("level"), code.alias("code"))
    return months, without


def weather_provenance(buildings: DataFrame, span: DataFrame, queries: DataFrame,
                       archive_months: DataFrame, locations: DataFrame) -> DataFrame:
    """Where each building's weather came from and which place its query resolved to."""
    has_span = span.select("building_id", F.lit(True).alias("_billed"))
    has_archive = archive_months.select("building_id").distinct().withColumn("_archive", F.lit(True))
    joined = (buildings.select("building_id")
              .join(has_span, "building_id", "left")
              .join(has_archive, "building_id", "left")
              .join(queries, "building_id", "left")
              .join(locations.where("found").select("location_query", "label", "latitude", "longitude"),
                    "location_query", "left"))
    billed = F.coalesce(F.col("_billed"), F.lit(False))
    source = (F.when(~billed, "unavailable")
              .when(F.coalesce(F.col("_archive"), F.lit(False)), "archive").otherwise("missing"))
    return joined.select(
        "building_id", source.alias("source"),
        F.when(billed, F.col("location_query")).alias("location_query"),
        F.when(billed, F.col("label")).alias("resolved_name"),
        F.when(billed, F.col("latitude")).alias("latitude"),
        F.when(billed, F.col("longitude")).alias("longitude"))


def weather_coverage(fragments: DataFrame, buildings: DataFrame, weather: DataFrame) -> DataFrame:
    """Per building: fragments, those without weather, those multiplied by repeated months."""
    located = fragments.select("building_id", "upload_id", "source_row", "billing_month").join(
        buildings.select("building_id", "location_id"), "building_id", "left")
    matches = weather.groupBy("location_id", "billing_month").agg(
        F.count(F.lit(1)).alias("_matches"),
        F.count_if(F.col("avg_temp").isNull()).alias("_null_temps"))
    per_fragment = located.join(matches, ["location_id", "billing_month"], "left")
    matched = F.coalesce(F.col("_matches"), F.lit(0))
    no_weather = (matched == 0) | (F.col("_null_temps") > 0)
    return per_fragment.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("fragments"),
        F.count_if(no_weather).alias("without_weather"),
        F.count_if(matched > 1).alias("multiplied"),
        F.count_distinct(F.when(no_weather, F.col("billing_month"))).alias("missing_months"))
