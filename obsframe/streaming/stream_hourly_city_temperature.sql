-- stream_hourly_city_temperature: DuckDB statement of the final table once every row has arrived.
SELECT city, date_trunc('hour', datetime) AS window_start,
       avg(temperature) AS mean_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, count(*) AS readings
FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM temperature_readings) WHERE datetime IS NOT NULL) GROUP BY 1, 2
