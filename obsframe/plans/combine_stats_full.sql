-- combine_stats_full: DuckDB statement of the expected result, over the weather tables as views.
WITH dim AS (SELECT DISTINCT City, Country FROM city_attributes),
hs AS (
  SELECT dim.Country AS country, CAST(date_trunc('month', datetime) AS DATE) AS month, avg(humidity) AS mean_humidity, stddev_samp(humidity) AS stddev_humidity, min(humidity) AS min_humidity, max(humidity) AS max_humidity
  FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity FROM humidity_readings) WHERE datetime IS NOT NULL) r LEFT JOIN dim ON r.city = dim.City GROUP BY 1, 2
),
ts AS (
  SELECT dim.Country AS country, CAST(date_trunc('month', datetime) AS DATE) AS month, avg(temperature) AS mean_temperature, stddev_samp(temperature) AS stddev_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature
  FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM temperature_readings) WHERE datetime IS NOT NULL) r LEFT JOIN dim ON r.city = dim.City GROUP BY 1, 2
),
ps AS (
  SELECT dim.Country AS country, CAST(date_trunc('month', datetime) AS DATE) AS month, avg(pressure) AS mean_pressure, stddev_samp(pressure) AS stddev_pressure, min(pressure) AS min_pressure, max(pressure) AS max_pressure
  FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure FROM pressure_readings) WHERE datetime IS NOT NULL) r LEFT JOIN dim ON r.city = dim.City GROUP BY 1, 2
),
k AS (SELECT country, month FROM hs UNION SELECT country, month FROM ts UNION SELECT country, month FROM ps)
SELECT k.country, k.month, hs.mean_humidity, hs.stddev_humidity, hs.min_humidity, hs.max_humidity, ts.mean_temperature, ts.stddev_temperature, ts.min_temperature, ts.max_temperature, ps.mean_pressure, ps.stddev_pressure, ps.min_pressure, ps.max_pressure
FROM k
LEFT JOIN hs ON k.country IS NOT DISTINCT FROM hs.country AND k.month = hs.month
LEFT JOIN ts ON k.country IS NOT DISTINCT FROM ts.country AND k.month = ts.month
LEFT JOIN ps ON k.country IS NOT DISTINCT FROM ps.country AND k.month = ps.month
