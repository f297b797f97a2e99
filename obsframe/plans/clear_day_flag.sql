-- clear_day_flag: DuckDB statement of the expected result, over the weather tables as views.
WITH d AS (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, weather_description AS weather_description FROM description_readings) WHERE datetime IS NOT NULL),
daily AS (SELECT CAST(datetime AS DATE) AS date, city,
         count(*) FILTER (WHERE weather_description = 'sky is clear') AS clear_weather_hours,
         count(*) FILTER (WHERE weather_description <> 'sky is clear') AS not_clear_weather_hours
  FROM d GROUP BY 1, 2),
flags AS (SELECT *, clear_weather_hours > not_clear_weather_hours AS is_clear_day FROM daily)
SELECT * FROM flags
