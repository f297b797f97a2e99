-- temperature_anomalies_monthly: DuckDB statement of the expected result, over the weather tables as views.
WITH t AS (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM temperature_readings) WHERE datetime IS NOT NULL),
m AS (SELECT city, CAST(date_trunc('month', datetime) AS DATE) AS month, avg(temperature) AS mean_temperature, count(*) AS readings
      FROM t WHERE temperature IS NOT NULL GROUP BY 1, 2),
n AS (SELECT city, month(month) AS of_year, avg(mean_temperature) AS normal_temperature, count(*) AS years FROM m GROUP BY 1, 2)
SELECT m.city, m.month, mean_temperature, readings, normal_temperature, years, mean_temperature - normal_temperature AS anomaly
FROM m JOIN n ON m.city IS NOT DISTINCT FROM n.city AND month(m.month) = n.of_year
