-- load_observations: DuckDB statement of the expected result, over the weather tables as views.
WITH u AS (
  SELECT 'humidity' AS measure, datetime, city, humidity AS value, CAST(NULL AS VARCHAR) AS weather_description FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity FROM humidity_readings) WHERE datetime IS NOT NULL)
  UNION ALL SELECT 'pressure' AS measure, datetime, city, pressure AS value, CAST(NULL AS VARCHAR) AS weather_description FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure FROM pressure_readings) WHERE datetime IS NOT NULL)
  UNION ALL SELECT 'temperature' AS measure, datetime, city, temperature AS value, CAST(NULL AS VARCHAR) AS weather_description FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM temperature_readings) WHERE datetime IS NOT NULL)
  UNION ALL SELECT 'weather_description' AS measure, datetime, city, CAST(NULL AS DOUBLE) AS value, weather_description AS weather_description FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, weather_description AS weather_description FROM description_readings) WHERE datetime IS NOT NULL)
)
SELECT u.measure, u.datetime, CAST(u.datetime AS DATE) AS date, u.city, dim.Country AS country, u.value, u.weather_description
FROM u LEFT JOIN (SELECT DISTINCT City, Country FROM city_attributes) dim ON u.city = dim.City
