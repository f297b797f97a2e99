-- city_match_report: DuckDB statement of the expected result, over the weather tables as views.
WITH r AS (SELECT city, count(*) AS n FROM pressure_readings GROUP BY city),
dim AS (SELECT DISTINCT City, Country FROM city_attributes),
k AS (SELECT city FROM r UNION SELECT City FROM dim)
SELECT k.city, k.city IN (SELECT city FROM r) AS in_readings,
       k.city IN (SELECT City FROM dim) AS in_dimension,
       coalesce(r.n, 0) AS readings, dim.Country AS country
FROM k LEFT JOIN r ON k.city = r.city LEFT JOIN dim ON k.city = dim.City
