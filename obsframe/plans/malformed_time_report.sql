-- malformed_time_report: DuckDB statement of the expected result, over the weather tables as views.
WITH r AS (
  SELECT 'humidity_readings' AS source, datetime, city FROM humidity_readings
  UNION ALL SELECT 'pressure_readings' AS source, datetime, city FROM pressure_readings
  UNION ALL SELECT 'temperature_readings' AS source, datetime, city FROM temperature_readings
  UNION ALL SELECT 'description_readings' AS source, datetime, city FROM description_readings
),
c AS (
  SELECT source, city,
         count(*) FILTER (WHERE datetime IS NULL OR datetime = '') AS missing,
         count(*) FILTER (WHERE datetime IS NOT NULL AND datetime <> ''
                          AND (CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS malformed,
         count(*) AS total_rows
  FROM r GROUP BY 1, 2
)
SELECT * FROM c WHERE missing + malformed > 0
