-- city_stats_yearly: DuckDB statement of the expected result, over the weather tables as views.
WITH hs AS (SELECT city, CAST(date_trunc('year', datetime) AS DATE) AS year, avg(humidity) AS mean_humidity, stddev_samp(humidity) AS stddev_humidity, min(humidity) AS min_humidity, max(humidity) AS max_humidity FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity FROM humidity_readings) WHERE datetime IS NOT NULL) GROUP BY 1, 2),
ts AS (SELECT city, CAST(date_trunc('year', datetime) AS DATE) AS year, avg(temperature) AS mean_temperature, stddev_samp(temperature) AS stddev_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM temperature_readings) WHERE datetime IS NOT NULL) GROUP BY 1, 2),
ps AS (SELECT city, CAST(date_trunc('year', datetime) AS DATE) AS year, avg(pressure) AS mean_pressure, stddev_samp(pressure) AS stddev_pressure, min(pressure) AS min_pressure, max(pressure) AS max_pressure FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure FROM pressure_readings) WHERE datetime IS NOT NULL) GROUP BY 1, 2),
k AS (SELECT city, year FROM hs UNION SELECT city, year FROM ts UNION SELECT city, year FROM ps)
SELECT k.city, k.year, hs.mean_humidity, hs.stddev_humidity, hs.min_humidity, hs.max_humidity, ts.mean_temperature, ts.stddev_temperature, ts.min_temperature, ts.max_temperature, ps.mean_pressure, ps.stddev_pressure, ps.min_pressure, ps.max_pressure
FROM k
LEFT JOIN hs ON k.city = hs.city AND k.year = hs.year
LEFT JOIN ts ON k.city = ts.city AND k.year = ts.year
LEFT JOIN ps ON k.city = ps.city AND k.year = ps.year
