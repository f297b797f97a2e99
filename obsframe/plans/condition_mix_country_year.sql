-- condition_mix_country_year: DuckDB statement of the expected result, over the weather tables as views.
WITH d AS (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, weather_description AS weather_description FROM description_readings) WHERE datetime IS NOT NULL),
g AS (
  SELECT dim.Country AS country, CAST(year(d.datetime) AS INTEGER) AS year, c.category, count(*) AS hours
  FROM d JOIN condition_categories c ON d.weather_description = c.description
  LEFT JOIN (SELECT DISTINCT City, Country FROM city_attributes) dim ON d.city = dim.City
  GROUP BY 1, 2, 3
)
SELECT country, year, category, hours,
       hours / sum(hours) OVER (PARTITION BY country, year) AS share
FROM g
