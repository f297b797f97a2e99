-- longest_clear_streak: DuckDB statement of the expected result, over the weather tables as views.
WITH d AS (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, weather_description AS weather_description FROM description_readings) WHERE datetime IS NOT NULL),
daily AS (SELECT CAST(datetime AS DATE) AS date, city,
         count(*) FILTER (WHERE weather_description = 'sky is clear') AS clear_weather_hours,
         count(*) FILTER (WHERE weather_description <> 'sky is clear') AS not_clear_weather_hours
  FROM d GROUP BY 1, 2),
flags AS (SELECT *, clear_weather_hours > not_clear_weather_hours AS is_clear_day FROM daily),
obs AS (SELECT DISTINCT city, CAST(year(date) AS INTEGER) AS year FROM flags),
clear AS (
  SELECT city, CAST(year(date) AS INTEGER) AS year, date,
         date - CAST(row_number() OVER (PARTITION BY city, year(date) ORDER BY date) AS INTEGER) AS grp
  FROM flags WHERE is_clear_day
),
runs AS (SELECT city, year, grp, count(*) AS len, min(date) AS start FROM clear GROUP BY 1, 2, 3),
best AS (
  SELECT city, year, len, start,
         row_number() OVER (PARTITION BY city, year ORDER BY len DESC, start ASC) AS pick
  FROM runs
)
SELECT o.city, o.year, CAST(coalesce(b.len, 0) AS INTEGER) AS longest_streak, b.start AS streak_start
FROM obs o LEFT JOIN best b ON b.city = o.city AND b.year = o.year AND b.pick = 1
