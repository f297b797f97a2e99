-- category_hours_monthly: DuckDB statement of the expected result, over the weather tables as views.
WITH d AS (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, weather_description AS weather_description FROM description_readings) WHERE datetime IS NOT NULL)
SELECT d.city, CAST(date_trunc('month', d.datetime) AS DATE) AS month_id, c.category, count(*) AS hours
FROM d JOIN condition_categories c ON d.weather_description = c.description
GROUP BY 1, 2, 3
