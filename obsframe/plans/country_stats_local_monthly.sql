-- country_stats_local_monthly: DuckDB statement of the expected result, over the weather tables as views.
WITH u AS (
  SELECT 'humidity' AS measure, r.city, r.humidity AS value, timezone(z.timezone, timezone('UTC', r.datetime)) AS local_datetime FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity FROM humidity_readings) WHERE datetime IS NOT NULL) r JOIN city_zones z ON r.city = z.city WHERE z.timezone IS NOT NULL
  UNION ALL SELECT 'temperature' AS measure, r.city, r.temperature AS value, timezone(z.timezone, timezone('UTC', r.datetime)) AS local_datetime FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM temperature_readings) WHERE datetime IS NOT NULL) r JOIN city_zones z ON r.city = z.city WHERE z.timezone IS NOT NULL
  UNION ALL SELECT 'pressure' AS measure, r.city, r.pressure AS value, timezone(z.timezone, timezone('UTC', r.datetime)) AS local_datetime FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure FROM pressure_readings) WHERE datetime IS NOT NULL) r JOIN city_zones z ON r.city = z.city WHERE z.timezone IS NOT NULL
)
SELECT dim.Country AS country, CAST(date_trunc('month', u.local_datetime) AS DATE) AS local_month, avg(CASE WHEN measure = 'humidity' THEN value END) AS mean_humidity, stddev_samp(CASE WHEN measure = 'humidity' THEN value END) AS stddev_humidity, min(CASE WHEN measure = 'humidity' THEN value END) AS min_humidity, max(CASE WHEN measure = 'humidity' THEN value END) AS max_humidity, avg(CASE WHEN measure = 'temperature' THEN value END) AS mean_temperature, stddev_samp(CASE WHEN measure = 'temperature' THEN value END) AS stddev_temperature, min(CASE WHEN measure = 'temperature' THEN value END) AS min_temperature, max(CASE WHEN measure = 'temperature' THEN value END) AS max_temperature, avg(CASE WHEN measure = 'pressure' THEN value END) AS mean_pressure, stddev_samp(CASE WHEN measure = 'pressure' THEN value END) AS stddev_pressure, min(CASE WHEN measure = 'pressure' THEN value END) AS min_pressure, max(CASE WHEN measure = 'pressure' THEN value END) AS max_pressure
FROM u LEFT JOIN (SELECT DISTINCT City, Country FROM city_attributes) dim ON u.city = dim.City
GROUP BY 1, 2
