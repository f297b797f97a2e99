-- calendar_parts: DuckDB statement of the expected result, over the weather tables as views.
SELECT datetime, city, humidity, CAST(datetime AS DATE) AS date,
       CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month,
       CAST(date_trunc('month', datetime) AS DATE) AS month_id
FROM (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity FROM humidity_readings) WHERE datetime IS NOT NULL)
