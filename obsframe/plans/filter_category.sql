-- filter_category: DuckDB statement of the expected result, over the weather tables as views.
SELECT datetime, city, weather_description FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, weather_description AS weather_description FROM description_readings) WHERE datetime IS NOT NULL)
WHERE weather_description IN (SELECT description FROM condition_categories WHERE category = 'wintry_weather')
