-- enrich_country: DuckDB statement of the expected result, over the weather tables as views.
SELECT h.datetime, h.city, h.humidity, dim.Country AS country
FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity FROM humidity_readings) WHERE datetime IS NOT NULL) h LEFT JOIN (SELECT DISTINCT City, Country FROM city_attributes) dim ON h.city = dim.City
