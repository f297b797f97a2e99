-- clean_observations: DuckDB statement of the expected result, over the weather tables as views.
SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM temperature_readings) WHERE datetime IS NOT NULL
