-- stream_reading_coverage_daily: DuckDB statement of the final table once every row has arrived.
WITH v AS (
  SELECT 'humidity_readings' AS source, datetime, city FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity FROM humidity_readings) WHERE datetime IS NOT NULL)
  UNION ALL SELECT 'pressure_readings' AS source, datetime, city FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure FROM pressure_readings) WHERE datetime IS NOT NULL)
  UNION ALL SELECT 'temperature_readings' AS source, datetime, city FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM temperature_readings) WHERE datetime IS NOT NULL)
  UNION ALL SELECT 'description_readings' AS source, datetime, city FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, weather_description AS weather_description FROM description_readings) WHERE datetime IS NOT NULL)
)
SELECT city, CAST(datetime AS DATE) AS date,
       count(*) FILTER (WHERE source = 'humidity_readings') AS humidity_rows,
       count(*) FILTER (WHERE source = 'pressure_readings') AS pressure_rows,
       count(*) FILTER (WHERE source = 'temperature_readings') AS temperature_rows,
       count(*) FILTER (WHERE source = 'description_readings') AS description_rows
FROM v GROUP BY 1, 2
