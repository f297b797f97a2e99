-- repair_reading_texts: DuckDB statement of the expected result, over the weather tables as views.
WITH cities AS (
  SELECT trim(regexp_replace(lower(City), '[\p{Z}\t-\r\x{85}]+', ' ', 'g')) AS form, min(City) AS official
  FROM city_attributes GROUP BY 1 HAVING count(DISTINCT City) = 1
),
descriptions AS (
  SELECT trim(regexp_replace(lower(description), '[\p{Z}\t-\r\x{85}]+', ' ', 'g')) AS form, min(description) AS official
  FROM condition_categories GROUP BY 1 HAVING count(DISTINCT description) = 1
),
r AS (
  SELECT 'humidity_readings' AS source, datetime, city, humidity AS value, CAST(NULL AS VARCHAR) AS weather_description FROM humidity_readings
  UNION ALL SELECT 'pressure_readings', datetime, city, pressure, NULL FROM pressure_readings
  UNION ALL SELECT 'temperature_readings', datetime, city, temperature, NULL FROM temperature_readings
  UNION ALL SELECT 'description_readings', datetime, city, NULL, weather_description FROM description_readings
)
SELECT r.source, r.datetime, coalesce(c.official, r.city) AS city, r.value, coalesce(d.official, r.weather_description) AS weather_description
FROM r
LEFT JOIN cities c ON trim(regexp_replace(lower(r.city), '[\p{Z}\t-\r\x{85}]+', ' ', 'g')) = c.form
LEFT JOIN descriptions d ON trim(regexp_replace(lower(r.weather_description), '[\p{Z}\t-\r\x{85}]+', ' ', 'g')) = d.form
