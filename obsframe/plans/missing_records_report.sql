-- missing_records_report: DuckDB statement of the expected result, over the weather tables as views.
WITH v AS (
  SELECT 'humidity_readings' AS source, datetime, city FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity FROM humidity_readings) WHERE datetime IS NOT NULL)
  UNION ALL SELECT 'pressure_readings' AS source, datetime, city FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure FROM pressure_readings) WHERE datetime IS NOT NULL)
  UNION ALL SELECT 'temperature_readings' AS source, datetime, city FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM temperature_readings) WHERE datetime IS NOT NULL)
  UNION ALL SELECT 'description_readings' AS source, datetime, city FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, weather_description AS weather_description FROM description_readings) WHERE datetime IS NOT NULL)
),
k AS (SELECT city, count(DISTINCT datetime) AS expected FROM v GROUP BY city),
s AS (SELECT * FROM (VALUES ('humidity_readings'), ('pressure_readings'), ('temperature_readings'), ('description_readings')) x(source)),
p AS (SELECT city, source, count(DISTINCT datetime) AS present FROM v GROUP BY 1, 2)
SELECT k.city, s.source, k.expected, coalesce(p.present, 0) AS present, k.expected - coalesce(p.present, 0) AS missing
FROM k CROSS JOIN s LEFT JOIN p ON p.city = k.city AND p.source = s.source
