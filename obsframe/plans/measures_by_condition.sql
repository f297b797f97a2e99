-- measures_by_condition: DuckDB statement of the expected result, over the weather tables as views.
WITH d AS (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, weather_description FROM description_readings) WHERE datetime IS NOT NULL),
h AS (SELECT city, datetime, avg(humidity) AS humidity FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity FROM humidity_readings) WHERE datetime IS NOT NULL) GROUP BY 1, 2),
p AS (SELECT city, datetime, avg(pressure) AS pressure FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure FROM pressure_readings) WHERE datetime IS NOT NULL) GROUP BY 1, 2),
t AS (SELECT city, datetime, avg(temperature) AS temperature FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM temperature_readings) WHERE datetime IS NOT NULL) GROUP BY 1, 2)
SELECT dim.Country AS country, c.category, count(*) AS readings,
       avg(humidity) AS mean_humidity, avg(pressure) AS mean_pressure, avg(temperature) AS mean_temperature
FROM d JOIN (SELECT DISTINCT description, category FROM condition_categories) c ON d.weather_description = c.description
LEFT JOIN h ON h.city = d.city AND h.datetime = d.datetime
LEFT JOIN p ON p.city = d.city AND p.datetime = d.datetime
LEFT JOIN t ON t.city = d.city AND t.datetime = d.datetime
LEFT JOIN (SELECT DISTINCT City, Country FROM city_attributes) dim ON d.city = dim.City
GROUP BY 1, 2
