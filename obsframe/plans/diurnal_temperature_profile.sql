-- diurnal_temperature_profile: DuckDB statement of the expected result, over the weather tables as views.
WITH lt AS (SELECT t.datetime, t.city, t.temperature,
         timezone(z.timezone, timezone('UTC', t.datetime)) AS local_datetime
  FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM temperature_readings) WHERE datetime IS NOT NULL) t JOIN city_zones z ON t.city = z.city
  WHERE z.timezone IS NOT NULL AND t.temperature IS NOT NULL)
SELECT city, CAST(hour(local_datetime) AS INTEGER) AS local_hour, avg(temperature) AS mean_temperature, count(*) AS readings
FROM lt GROUP BY 1, 2
