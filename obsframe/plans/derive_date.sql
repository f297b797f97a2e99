-- derive_date: DuckDB statement of the expected result, over the weather tables as views.
SELECT datetime, city, pressure, CAST(datetime AS DATE) AS date FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure FROM pressure_readings) WHERE datetime IS NOT NULL)
