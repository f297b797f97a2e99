-- rank_changes_all_years: DuckDB statement of the expected result, over the weather tables as views.
WITH lt AS (SELECT t.datetime, t.city, t.temperature,
         timezone(z.timezone, timezone('UTC', t.datetime)) AS local_datetime
  FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM temperature_readings) WHERE datetime IS NOT NULL) t JOIN city_zones z ON t.city = z.city
  WHERE z.timezone IS NOT NULL AND t.temperature IS NOT NULL),
mid AS (SELECT * FROM lt WHERE CAST(local_datetime AS TIME) BETWEEN TIME '12:00:00' AND TIME '15:00:00'),
yr AS (
  SELECT CAST(year(local_datetime) AS INTEGER) AS year, city,
         avg(temperature) FILTER (WHERE month(local_datetime) IN (6, 7, 8, 9)) AS hot_mean,
         avg(temperature) FILTER (WHERE month(local_datetime) IN (1, 2, 3, 4)) AS cold_mean
  FROM mid GROUP BY 1, 2
),
ranges AS (
  SELECT y.year, dim.Country AS country, y.city, y.hot_mean, y.cold_mean,
         abs(y.hot_mean - y.cold_mean) AS temperature_range
  FROM yr y LEFT JOIN (SELECT DISTINCT City, Country FROM city_attributes) dim ON y.city = dim.City
  WHERE y.hot_mean IS NOT NULL AND y.cold_mean IS NOT NULL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country, year
                 ORDER BY temperature_range DESC, city COLLATE "C" ASC) AS INTEGER) AS rank
  FROM ranges
)
SELECT c.country, c.year, c.city, c.temperature_range, c.rank, b.rank AS previous_rank, b.rank - c.rank AS rank_change
FROM ranked c LEFT JOIN ranked b ON b.city = c.city AND b.year = c.year - 1
