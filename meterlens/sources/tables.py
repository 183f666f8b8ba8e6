"""Fixed schemas of the raw input tables and a reader that never infers types.

Each table is read with its declared ``StructType`` so that a file with a
drifting schema fails at the scan instead of silently changing column types.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BUILDINGS = T.StructType([
    T.StructField("building_id", T.LongType()),
    T.StructField("building_name", T.StringType()),
    T.StructField("building_type", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("floor_area_sqft", T.DoubleType()),
    T.StructField("year_built", T.IntegerType()),
    T.StructField("location_id", T.LongType()),
])

AUDIT_SETTINGS = T.StructType([
    T.StructField("building_id", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("use_building_address", T.BooleanType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("electricity_mtco2e_per_kwh", T.DoubleType()),
    T.StructField("gas_mtco2e_per_therm", T.DoubleType()),
    T.StructField("compliance_mode", T.StringType()),
    T.StructField("emissions_limit_mtco2e", T.DoubleType()),
    T.StructField("penalty_rate_usd_per_mtco2e", T.DoubleType()),
])

BILL_UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("building_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("replaces_upload_id", T.LongType()),
])

UTILITY_BILLS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("building_id", T.LongType()),
    T.StructField("source_row", T.IntegerType()),
    T.StructField("billing_start", T.StringType()),
    T.StructField("billing_end", T.StringType()),
    T.StructField("utility_type", T.StringType()),
    T.StructField("usage", T.StringType()),
    T.StructField("usage_unit", T.StringType()),
    T.StructField("cost", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

WEATHER_MONTHLY = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("avg_temp", T.DoubleType()),
])

GEOCODE_RESPONSES = T.StructType([
    T.StructField("location_query", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("response_json", T.StringType()),
])

ARCHIVE_RESPONSES = T.StructType([
    T.StructField("location_query", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("response_json", T.StringType()),
])

POINT_WEATHER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("response_json", T.StringType()),
])

SCHEMAS = {
    "buildings": BUILDINGS,
    "audit_settings": AUDIT_SETTINGS,
    "bill_uploads": BILL_UPLOADS,
    "utility_bills": UTILITY_BILLS,
    "weather_monthly": WEATHER_MONTHLY,
    "geocode_responses": GEOCODE_RESPONSES,
    "archive_responses": ARCHIVE_RESPONSES,
    "point_weather_responses": POINT_WEATHER_RESPONSES,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table (``<tables_dir>/<name>.parquet``) with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the raw input tables of one portfolio folder."""

    spark: SparkSession
    tables_dir: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def replaced(self, **tables: DataFrame) -> "Tables":
        """The same tables, with some of them replaced by other rows."""
        other = Tables(self.spark, self.tables_dir)
        other.__dict__.update(tables)
        return other

    @cached_property
    def buildings(self) -> DataFrame:
        return self._read("buildings")

    @cached_property
    def audit_settings(self) -> DataFrame:
        return self._read("audit_settings")

    @cached_property
    def bill_uploads(self) -> DataFrame:
        return self._read("bill_uploads")

    @cached_property
    def utility_bills(self) -> DataFrame:
        return self._read("utility_bills")

    @cached_property
    def weather_monthly(self) -> DataFrame:
        return self._read("weather_monthly")

    @cached_property
    def geocode_responses(self) -> DataFrame:
        return self._read("geocode_responses")

    @cached_property
    def archive_responses(self) -> DataFrame:
        return self._read("archive_responses")

    @cached_property
    def point_weather_responses(self) -> DataFrame:
        return self._read("point_weather_responses")
