-- uses: usable_readings
WITH moving AS (
  SELECT *, avg(systolique) OVER week AS week_sys, avg(diastolique) OVER week AS week_dia
  FROM usable_readings
  WINDOW week AS (PARTITION BY id_patient ORDER BY measured_utc::DATE
    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))
SELECT id_patient, measured_utc::DATE AS day, count(*) AS readings,
  avg(systolique) AS mean_sys, min(systolique) AS min_sys, max(systolique) AS max_sys,
  avg(diastolique) AS mean_dia, min(diastolique) AS min_dia, max(diastolique) AS max_dia,
  min(week_sys) AS mean_sys_7d, min(week_dia) AS mean_dia_7d
FROM moving GROUP BY ALL
