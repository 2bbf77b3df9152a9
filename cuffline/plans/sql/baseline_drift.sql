-- uses: usable_readings, resting_pressure
WITH daily AS (
  SELECT id_patient, measured_utc::DATE AS day, day - DATE '2026-01-01' AS x, avg(resting_sys) AS y
  FROM resting_pressure JOIN usable_readings USING (reading_id, id_patient)
    GROUP BY id_patient, day)
SELECT id_patient, count(*) AS days, min(day) AS first_day, max(day) AS last_day,
  regr_intercept(y, x) + regr_slope(y, x) * min(x) AS fitted_first,
  regr_intercept(y, x) + regr_slope(y, x) * max(x) AS fitted_last,
  CASE WHEN fitted_last > fitted_first + 5 THEN 'AUGMENTE'
       WHEN fitted_last < fitted_first - 5 THEN 'DIMINUE' ELSE 'STABLE' END AS drift
FROM daily GROUP BY id_patient HAVING count(*) >= 3
