-- repeated_readings_report: DuckDB statement of the expected result, over the weather tables as views.
WITH u AS (
  SELECT 'humidity_readings' AS source, datetime, city, count(*) AS copies, count(DISTINCT humidity) AS distinct_values
  FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity FROM humidity_readings) WHERE datetime IS NOT NULL) GROUP BY datetime, city HAVING count(*) > 1
  UNION ALL SELECT 'pressure_readings' AS source, datetime, city, count(*) AS copies, count(DISTINCT pressure) AS distinct_values
  FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure FROM pressure_readings) WHERE datetime IS NOT NULL) GROUP BY datetime, city HAVING count(*) > 1
  UNION ALL SELECT 'temperature_readings' AS source, datetime, city, count(*) AS copies, count(DISTINCT temperature) AS distinct_values
  FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM temperature_readings) WHERE datetime IS NOT NULL) GROUP BY datetime, city HAVING count(*) > 1
  UNION ALL SELECT 'description_readings' AS source, datetime, city, count(*) AS copies, count(DISTINCT weather_description) AS distinct_values
  FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, weather_description AS weather_description FROM description_readings) WHERE datetime IS NOT NULL) GROUP BY datetime, city HAVING count(*) > 1
)
SELECT *, distinct_values > 1 AS conflicting FROM u
