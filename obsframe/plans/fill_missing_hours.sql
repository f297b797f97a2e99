-- fill_missing_hours: DuckDB statement of the expected result, over the weather tables as views.
WITH r AS (
  SELECT city, CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS t, humidity, NULL AS pressure, NULL AS temperature FROM humidity_readings
  UNION ALL SELECT city, CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END, NULL, pressure, NULL FROM pressure_readings
  UNION ALL SELECT city, CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END, NULL, NULL, temperature FROM temperature_readings
),
means AS (
  SELECT city, date_trunc('hour', t) AS hour,
         avg(humidity) FILTER (WHERE NOT isnan(humidity)) AS humidity,
         avg(pressure) FILTER (WHERE NOT isnan(pressure)) AS pressure,
         avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS temperature
  FROM r WHERE t IS NOT NULL AND city IN (SELECT City FROM city_attributes) GROUP BY 1, 2
),
spans AS (SELECT city, min(hour) AS first, max(hour) AS last FROM means WHERE coalesce(humidity, pressure, temperature) IS NOT NULL GROUP BY 1),
hours AS (SELECT city, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS hour FROM spans),
grid AS (SELECT h.city, h.hour, epoch(h.hour) AS e, m.humidity, m.pressure, m.temperature FROM hours h LEFT JOIN means m ON h.city = m.city AND h.hour = m.hour),
near AS (
  SELECT *,
    last_value(CASE WHEN humidity IS NOT NULL THEN {'e': e, 'v': humidity} END IGNORE NULLS) OVER b AS h0,
    first_value(CASE WHEN humidity IS NOT NULL THEN {'e': e, 'v': humidity} END IGNORE NULLS) OVER a AS h1,
    last_value(CASE WHEN pressure IS NOT NULL THEN {'e': e, 'v': pressure} END IGNORE NULLS) OVER b AS p0,
    first_value(CASE WHEN pressure IS NOT NULL THEN {'e': e, 'v': pressure} END IGNORE NULLS) OVER a AS p1,
    last_value(CASE WHEN temperature IS NOT NULL THEN {'e': e, 'v': temperature} END IGNORE NULLS) OVER b AS t0,
    first_value(CASE WHEN temperature IS NOT NULL THEN {'e': e, 'v': temperature} END IGNORE NULLS) OVER a AS t1
  FROM grid
  WINDOW b AS (PARTITION BY city ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         a AS (PARTITION BY city ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT city, hour,
  coalesce(humidity, h0.v + (h1.v - h0.v) * (e - h0.e) / (h1.e - h0.e)) AS humidity,
  coalesce(pressure, p0.v + (p1.v - p0.v) * (e - p0.e) / (p1.e - p0.e)) AS pressure,
  coalesce(temperature, t0.v + (t1.v - t0.v) * (e - t0.e) / (t1.e - t0.e)) AS temperature,
  humidity IS NULL AND h0 IS NOT NULL AND h1 IS NOT NULL AS humidity_filled,
  pressure IS NULL AND p0 IS NOT NULL AND p1 IS NOT NULL AS pressure_filled,
  temperature IS NULL AND t0 IS NOT NULL AND t1 IS NOT NULL AS temperature_filled
FROM near
