-- cities_without_readings: DuckDB statement of the expected result, over the weather tables as views.
WITH r AS (
  SELECT 'humidity_readings' AS source, datetime, city FROM humidity_readings
  UNION ALL SELECT 'pressure_readings' AS source, datetime, city FROM pressure_readings
  UNION ALL SELECT 'temperature_readings' AS source, datetime, city FROM temperature_readings
  UNION ALL SELECT 'description_readings' AS source, datetime, city FROM description_readings
)
SELECT DISTINCT City AS city, Country AS country FROM city_attributes
WHERE City NOT IN (SELECT city FROM r)
