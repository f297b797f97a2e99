-- readings_unknown_city: DuckDB statement of the expected result, over the weather tables as views.
WITH r AS (
  SELECT 'humidity_readings' AS source, datetime, city FROM humidity_readings
  UNION ALL SELECT 'pressure_readings' AS source, datetime, city FROM pressure_readings
  UNION ALL SELECT 'temperature_readings' AS source, datetime, city FROM temperature_readings
  UNION ALL SELECT 'description_readings' AS source, datetime, city FROM description_readings
)
SELECT city, count(*) AS readings, min(CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END) AS first_datetime, max(CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END) AS last_datetime
FROM r WHERE city NOT IN (SELECT City FROM city_attributes WHERE City IS NOT NULL)
GROUP BY city
