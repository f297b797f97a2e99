-- filter_time_of_day: DuckDB statement of the expected result, over the weather tables as views.
WITH t AS (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM temperature_readings) WHERE datetime IS NOT NULL),
l AS (
  SELECT t.datetime, t.city, t.temperature, timezone(z.timezone, timezone('UTC', t.datetime)) AS local_datetime
  FROM t JOIN city_zones z ON t.city = z.city
)
SELECT * FROM l WHERE local_datetime IS NOT NULL AND CAST(local_datetime AS TIME) BETWEEN TIME '12:00:00' AND TIME '15:00:00'
