-- normalize_names: DuckDB statement of the expected result, over the weather tables as views.
SELECT City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude FROM city_attributes
