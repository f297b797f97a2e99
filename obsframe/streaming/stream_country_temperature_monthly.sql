-- stream_country_temperature_monthly: DuckDB statement of the final table once every row has arrived.
SELECT dim.Country AS country, CAST(date_trunc('month', t.datetime) AS DATE) AS month,
       avg(temperature) AS mean_temperature, stddev_samp(temperature) AS stddev_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature, count(t.temperature) AS readings
FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM temperature_readings) WHERE datetime IS NOT NULL) t LEFT JOIN (SELECT DISTINCT City, Country FROM city_attributes) dim ON t.city = dim.City
GROUP BY 1, 2
