-- heat_waves: DuckDB statement of the expected result, over the weather tables as views.
WITH t AS (SELECT * FROM (SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime, city, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM temperature_readings) WHERE datetime IS NOT NULL),
d AS (SELECT t.city, CAST(timezone(z.timezone, timezone('UTC', t.datetime)) AS DATE) AS date, max(temperature) AS highest
      FROM t JOIN city_zones z ON t.city = z.city WHERE z.timezone IS NOT NULL AND temperature IS NOT NULL GROUP BY 1, 2),
hot AS (SELECT city, date, highest FROM d
        WHERE 100 * (SELECT count(*) FROM d o WHERE o.city = d.city AND o.highest < d.highest) >= 95 * (SELECT count(*) FROM d o WHERE o.city = d.city)),
starts AS (SELECT *, CASE WHEN lag(date) OVER (PARTITION BY city ORDER BY date) = date - 1 THEN 0 ELSE 1 END AS starts FROM hot),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY city ORDER BY date) AS run FROM starts)
SELECT city, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days, max(highest) AS max_temperature
FROM runs GROUP BY city, run HAVING count(*) >= 3
