-- clearest_cities_per_country: DuckDB statement of the expected result, over the weather tables as views.
WITH d AS (SELECT * FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, weather_description AS weather_description FROM description_readings) WHERE datetime IS NOT NULL) WHERE month(datetime) IN (3, 4, 5)),
daily AS (SELECT CAST(datetime AS DATE) AS date, city,
         count(*) FILTER (WHERE weather_description = 'sky is clear') AS clear_weather_hours,
         count(*) FILTER (WHERE weather_description <> 'sky is clear') AS not_clear_weather_hours
  FROM d GROUP BY 1, 2),
flags AS (SELECT *, clear_weather_hours > not_clear_weather_hours AS is_clear_day FROM daily),
monthly AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month_id, city,
         count(*) FILTER (WHERE is_clear_day) AS clear_days
  FROM flags GROUP BY 1, 2),
y AS (SELECT city, CAST(year(date) AS INTEGER) AS year, count(*) FILTER (WHERE is_clear_day) AS spring_clear_days FROM flags GROUP BY 1, 2),
r AS (
  SELECT dim.Country AS country, y.year, y.city, y.spring_clear_days,
         CAST(row_number() OVER (PARTITION BY dim.Country, y.year ORDER BY y.spring_clear_days DESC, y.city COLLATE "C") AS INTEGER) AS rank
  FROM y LEFT JOIN (SELECT DISTINCT City, Country FROM city_attributes) dim ON y.city = dim.City
)
SELECT country, year, rank, city, spring_clear_days FROM r WHERE rank <= 3
