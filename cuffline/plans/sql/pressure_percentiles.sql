-- uses: usable_readings
SELECT day, measure, count(*) AS readings, quantile_disc(pressure, 0.05) AS p05,
  quantile_disc(pressure, 0.5) AS p50, quantile_disc(pressure, 0.95) AS p95,
  quantile_disc(pressure, 0.99) AS p99
FROM (
  SELECT measured_utc::DATE AS day, unnest(['systolique', 'diastolique']) AS measure,
    unnest([systolique, diastolique]) AS pressure
  FROM usable_readings)
GROUP BY ALL
