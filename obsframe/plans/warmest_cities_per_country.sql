-- warmest_cities_per_country: DuckDB statement of the expected result, over the weather tables as views.
WITH y AS (
  SELECT city, CAST(year(datetime) AS INTEGER) AS year, avg(temperature) AS mean_temperature
  FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM temperature_readings) WHERE datetime IS NOT NULL) WHERE temperature IS NOT NULL GROUP BY 1, 2
),
r AS (
  SELECT dim.Country AS country, y.year, y.city, y.mean_temperature,
         CAST(row_number() OVER (PARTITION BY dim.Country, y.year ORDER BY y.mean_temperature DESC, y.city COLLATE "C") AS INTEGER) AS rank
  FROM y LEFT JOIN (SELECT DISTINCT City, Country FROM city_attributes) dim ON y.city = dim.City
)
SELECT country, year, rank, city, mean_temperature FROM r WHERE rank <= 3
