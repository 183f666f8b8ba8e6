"""Stored answers of the geocoding and daily-weather services.

The audit never calls these services from Spark.  A fetcher outside the job
answers the requests listed by ``refresh_weather_store`` and appends its
answers with :func:`append_responses`; the functions here parse what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from meterlens.functions.columns import iso_date

GEOCODE_JSON = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("admin1", T.StringType()),
    ]))),
])

ARCHIVE_JSON = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m_mean", T.ArrayType(T.DoubleType())),
    ])),
])

WINDOW_KEYS = ["location_query", "start_date", "end_date"]


def latest_by(df: DataFrame, keys: list[str], ts: str, cols: list[str]) -> DataFrame:
    """The row with the greatest ``ts`` per key, as a map-side-combinable aggregate."""
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(ts)).alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in cols]))


def resolve_locations(responses: DataFrame) -> DataFrame:
    """First geocoder hit per query (latest fetch) with a display label; misses have ``found`` false."""
    latest = latest_by(responses, ["location_query"], "fetched_at", ["fetched_at", "response_json"])
    parsed = latest.select("location_query",
                           F.from_json("response_json", GEOCODE_JSON).alias("r"))
    hit = F.get(F.col("r.results"), 0)
    found = F.coalesce(F.size("r.results") > 0, F.lit(False))

    def part(c: str):
        return F.when(hit[c] != "", hit[c])

    label = F.concat_ws(", ", part("name"), part("admin1"), part("country_code"))
    return parsed.select(
        "location_query", found.alias("found"),
        F.when(found, hit["latitude"]).alias("latitude"),
        F.when(found, hit["longitude"]).alias("longitude"),
        F.when(found, hit["name"]).alias("name"),
        F.when(found, label).alias("label"))


def location_misses(locations: DataFrame) -> DataFrame:
    """Geocoding misses as error messages."""
    return locations.where(~F.col("found")).select(
        "location_query", F.lit("error").alias("level"), F.lit("location_not_found").alias("code"),
        F.concat(F.lit("No geocoding result for location: "), F.col("location_query")).alias("message"))


def latest_archive(responses: DataFrame) -> DataFrame:
    """Latest fetch per requested window, with the parsed daily arrays and a usability flag."""
    latest = latest_by(responses, WINDOW_KEYS, "fetched_at", ["fetched_at", "response_json"])
    return parsed_archive(latest)


def parsed_archive(responses: DataFrame) -> DataFrame:
    parsed = responses.withColumn("_r", F.from_json("response_json", ARCHIVE_JSON))
    times, temps = F.col("_r.daily.time"), F.col("_r.daily.temperature_2m_mean")
    usable = F.coalesce(times.isNotNull() & temps.isNotNull() & (F.size(times) == F.size(temps)), F.lit(False))
    return parsed.select(*[c for c in responses.columns if c != "response_json"],
                         F.col("_r.daily").isNotNull().alias("has_daily"),
                         usable.alias("usable"), times.alias("times"), temps.alias("temps"))


def days_of(archive: DataFrame, keys: list[str]) -> DataFrame:
    """One row per array position of usable responses: ``obs_date`` and ``avg_temp``."""
    return (archive.where("usable")
            .select(*keys, F.inline(F.arrays_zip(F.col("times").alias("t"), F.col("temps").alias("v"))))
            .select(*keys, iso_date("t").alias("obs_date"), F.col("v").alias("avg_temp")))


def unpack_daily_weather(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Day rows of the latest usable response per window, and the unusable responses."""
    archive = latest_archive(responses)
    days = days_of(archive, WINDOW_KEYS)
    errors = archive.where(~F.col("usable")).select(
        *WINDOW_KEYS, "fetched_at",
        F.when(~F.col("has_daily"), "missing_daily").otherwise("unequal_arrays").alias("reason"))
    return days, errors


def monthly_temperature(days: DataFrame) -> DataFrame:
    """Mean of daily means per window and calendar month, over days inside the window."""
    inside = days.where(F.col("avg_temp").isNotNull()
                        & (F.col("obs_date") >= iso_date("start_date"))
                        & (F.col("obs_date") <= iso_date("end_date")))
    return (inside.groupBy(*WINDOW_KEYS, F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
            .agg(F.avg("avg_temp").alias("avg_temp")))


def append_responses(fetched: DataFrame, store_path: str) -> None:
    """Append newly fetched daily-weather answers to the Parquet response store.

    ``fetched`` has the archive columns (query, window, fetch time, JSON).
    Answers already stored (same query, window and fetch time) are skipped, so
    appending the same fetch twice stores it once.
    """
    spark = fetched.sparkSession
    cols = ["location_query", "start_date", "end_date", "fetched_at", "response_json"]
    new = fetched.select(*cols).dropDuplicates(["location_query", "start_date", "end_date", "fetched_at"])
    try:
        stored = spark.read.parquet(store_path).select("location_query", "start_date", "end_date", "fetched_at")
        new = new.join(stored, ["location_query", "start_date", "end_date", "fetched_at"], "left_anti")
    except AnalysisException:
        pass
    new.write.mode("append").parquet(store_path)
