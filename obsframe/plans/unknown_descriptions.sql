-- unknown_descriptions: DuckDB statement of the expected result, over the weather tables as views.
SELECT weather_description, count(*) AS readings, count(DISTINCT city) AS cities
FROM description_readings
WHERE weather_description IS NOT NULL
  AND weather_description NOT IN (SELECT description FROM condition_categories)
GROUP BY 1
