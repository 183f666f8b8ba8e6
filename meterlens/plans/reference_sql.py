"""DuckDB SQL stating what some jobs return, used to test the Spark jobs.

Each statement runs over the input tables registered as views under their
names and returns the same columns as the job of the same name.
"""

from __future__ import annotations

# Current bill lines: superseded uploads dropped, repeated deliveries once.
CURRENT_BILLS_SQL = """
SELECT DISTINCT b.upload_id, b.building_id, b.source_row, b.billing_start, b.billing_end, b.utility_type,
       b.usage, b.usage_unit, b.cost, b.received_at
FROM utility_bills b
WHERE b.upload_id NOT IN (SELECT replaces_upload_id FROM bill_uploads WHERE replaces_upload_id IS NOT NULL)
"""

# Buildings with defaults for null, empty or zero facts.
BUILDING_DEFAULTS_SQL = """
SELECT building_id,
       CASE WHEN building_name IS NULL OR building_name = '' THEN 'North Office' ELSE building_name END AS building_name,
       CASE WHEN building_type IS NULL OR building_type = '' THEN 'Office' ELSE building_type END AS building_type,
       CASE WHEN address IS NULL OR address = '' THEN '123 Main St' ELSE address END AS address,
       CASE WHEN floor_area_sqft IS NULL OR floor_area_sqft = 0 THEN 25000.0 ELSE floor_area_sqft END AS floor_area_sqft,
       CASE WHEN year_built IS NULL OR year_built = 0 THEN 1998 ELSE year_built END AS year_built
FROM buildings
"""

# Degree days of supplied months with a temperature.
DEGREE_DAYS_SQL = """
SELECT location_id, year, month, avg_temp,
       greatest(65.0 - avg_temp, 0.0) AS hdd, greatest(avg_temp - 65.0, 0.0) AS cdd
FROM weather_monthly WHERE avg_temp IS NOT NULL
"""

# Supplied weather seen through each building's location.
READ_MONTHLY_WEATHER_SQL = """
SELECT b.building_id, w.location_id, w.year, w.month, w.avg_temp
FROM buildings b JOIN weather_monthly w ON b.location_id = w.location_id
"""

# Current lines with their upload's file facts; columns absent from the header are null.
READ_BILLS_SQL = """
WITH uploads AS (
  SELECT upload_id, file_name, uploaded_at,
         list_transform(string_split(header, ','), lambda x: trim(x, ' \t\n\r')) AS names
  FROM bill_uploads
  WHERE upload_id NOT IN (SELECT replaces_upload_id FROM bill_uploads WHERE replaces_upload_id IS NOT NULL)
), lines AS (
  SELECT DISTINCT * FROM utility_bills
  WHERE upload_id NOT IN (SELECT replaces_upload_id FROM bill_uploads WHERE replaces_upload_id IS NOT NULL)
)
SELECT l.upload_id, l.building_id, l.source_row, u.file_name, u.uploaded_at,
       list_has_all(u.names, ['billing_start', 'billing_end', 'utility_type', 'usage', 'usage_unit', 'cost'])
         AS header_ok,
       CASE WHEN list_contains(u.names, 'billing_start') THEN l.billing_start END AS billing_start,
       CASE WHEN list_contains(u.names, 'billing_end') THEN l.billing_end END AS billing_end,
       CASE WHEN list_contains(u.names, 'utility_type') THEN l.utility_type END AS utility_type,
       CASE WHEN list_contains(u.names, 'usage') THEN l.usage END AS usage,
       CASE WHEN list_contains(u.names, 'usage_unit') THEN l.usage_unit END AS usage_unit,
       CASE WHEN list_contains(u.names, 'cost') THEN l.cost END AS cost
FROM lines l JOIN uploads u USING (upload_id)
"""

# One error per required column missing from a current upload's header.
MISSING_COLUMNS_SQL = """
WITH uploads AS (
  SELECT upload_id, building_id,
         list_transform(string_split(header, ','), lambda x: trim(x, ' \t\n\r')) AS names
  FROM bill_uploads
  WHERE upload_id NOT IN (SELECT replaces_upload_id FROM bill_uploads WHERE replaces_upload_id IS NOT NULL)
), missing AS (
  SELECT u.upload_id, u.building_id, r.column_name
  FROM uploads u,
       (SELECT unnest(['billing_end', 'billing_start', 'cost', 'usage', 'usage_unit', 'utility_type'])
          AS column_name) r
  WHERE NOT list_contains(u.names, r.column_name)
)
SELECT upload_id, building_id,
       CAST(row_number() OVER (PARTITION BY upload_id ORDER BY column_name) AS INTEGER) AS seq,
       column_name, 'error' AS level, 'missing_required_column' AS code,
       'Missing required column: ' || column_name AS message
FROM missing
"""

# Latest settings submission per building, normalised, with defaults.
CURRENT_SETTINGS_SQL = """
WITH latest AS (
  SELECT * FROM audit_settings
  QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY updated_at DESC) = 1
)
SELECT building_id, updated_at,
       coalesce(use_building_address, false) AS use_building_address,
       nullif(trim(zip_code, ' \t\n\r'), '') AS zip_code,
       coalesce(electricity_mtco2e_per_kwh, 0.000288962) AS electricity_mtco2e_per_kwh,
       coalesce(gas_mtco2e_per_therm, 0.005302) AS gas_mtco2e_per_therm,
       nullif(lower(compliance_mode), '') AS compliance_mode,
       emissions_limit_mtco2e,
       coalesce(penalty_rate_usd_per_mtco2e, 268.0) AS penalty_rate_usd_per_mtco2e
FROM latest
"""

# Weather lookup text per building: address when asked for or without a ZIP, else the ZIP.
LOCATION_QUERY_SQL = """
WITH settings AS (
  SELECT building_id, coalesce(use_building_address, false) AS use_address,
         nullif(trim(zip_code, ' \t\n\r'), '') AS zip
  FROM audit_settings
  QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY updated_at DESC) = 1
), defaults AS (
  SELECT building_id, CASE WHEN address IS NULL OR address = '' THEN '123 Main St' ELSE address END AS address
  FROM buildings
)
SELECT d.building_id,
       CASE WHEN coalesce(s.use_address, false) THEN d.address ELSE coalesce(s.zip, d.address) END
         AS location_query
FROM defaults d LEFT JOIN settings s USING (building_id)
"""

# Supplied weather of locations without an impossible month, with month key and degree days.
NORMALIZE_WEATHER_SQL = """
SELECT location_id, printf('%04d-%02d', year, month) AS billing_month, year, month, avg_temp,
       CASE WHEN avg_temp IS NOT NULL THEN greatest(65.0 - avg_temp, 0.0) END AS hdd,
       CASE WHEN avg_temp IS NOT NULL THEN greatest(avg_temp - 65.0, 0.0) END AS cdd
FROM weather_monthly
WHERE location_id NOT IN (SELECT location_id FROM weather_monthly WHERE month NOT BETWEEN 1 AND 12)
"""

# First geocoder hit of each query's latest answer, with its display label.
RESOLVE_LOCATIONS_SQL = """
WITH latest AS (
  SELECT location_query, arg_max(response_json, fetched_at) AS j
  FROM geocode_responses GROUP BY location_query
), hits AS (
  SELECT location_query, coalesce(json_array_length(j, '$.results') > 0, false) AS found,
         json_extract(j, '$.results[0]') AS hit
  FROM latest
)
SELECT location_query, found,
       CASE WHEN found THEN CAST(hit ->> 'latitude' AS DOUBLE) END AS latitude,
       CASE WHEN found THEN CAST(hit ->> 'longitude' AS DOUBLE) END AS longitude,
       CASE WHEN found THEN hit ->> 'name' END AS name,
       CASE WHEN found THEN concat_ws(', ', nullif(hit ->> 'name', ''), nullif(hit ->> 'admin1', ''),
                                      nullif(hit ->> 'country_code', '')) END AS label
FROM hits
"""

# Day rows of the latest usable daily-weather answer per requested window.
UNPACK_DAILY_WEATHER_SQL = """
WITH latest AS (
  SELECT location_query, start_date, end_date, arg_max(response_json, fetched_at) AS j
  FROM archive_responses GROUP BY location_query, start_date, end_date
), parsed AS (
  SELECT location_query, start_date, end_date,
         CAST(json_extract(j, '$.daily.time') AS VARCHAR[]) AS t,
         CAST(json_extract(j, '$.daily.temperature_2m_mean') AS DOUBLE[]) AS v
  FROM latest
), usable AS (
  SELECT * FROM parsed WHERE t IS NOT NULL AND v IS NOT NULL AND len(t) = len(v)
), days AS (
  SELECT location_query, start_date, end_date, t, v, unnest(range(1, len(t) + 1)) AS i FROM usable
)
SELECT location_query, start_date, end_date, CAST(t[i] AS DATE) AS obs_date, v[i] AS avg_temp
FROM days
"""

# Monthly means of those days inside each window.
MONTHLY_TEMPERATURE_SQL = """
WITH days AS (""" + UNPACK_DAILY_WEATHER_SQL + """)
SELECT location_query, start_date, end_date, CAST(year(obs_date) AS INTEGER) AS year,
       CAST(month(obs_date) AS INTEGER) AS month, avg(avg_temp) AS avg_temp
FROM days
WHERE avg_temp IS NOT NULL AND obs_date BETWEEN CAST(start_date AS DATE) AND CAST(end_date AS DATE)
GROUP BY ALL
"""

REFERENCE_SQL = {
    "resolve_locations": RESOLVE_LOCATIONS_SQL,
    "unpack_daily_weather": UNPACK_DAILY_WEATHER_SQL,
    "monthly_temperature": MONTHLY_TEMPERATURE_SQL,
    "read_bills": READ_BILLS_SQL,
    "missing_columns": MISSING_COLUMNS_SQL,
    "current_settings": CURRENT_SETTINGS_SQL,
    "location_query": LOCATION_QUERY_SQL,
    "normalize_weather": NORMALIZE_WEATHER_SQL,
    "current_bills": CURRENT_BILLS_SQL,
    "building_defaults": BUILDING_DEFAULTS_SQL,
    "degree_days": DEGREE_DAYS_SQL,
    "read_monthly_weather": READ_MONTHLY_WEATHER_SQL,
}
