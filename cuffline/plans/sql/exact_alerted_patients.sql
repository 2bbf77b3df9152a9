-- uses: usable_readings
SELECT DISTINCT day, niveau_alerte, count(*) OVER today AS alerts,
  count(DISTINCT id_patient) OVER today AS patients,
  count(DISTINCT id_patient) OVER week AS patients_7d
FROM (SELECT *, make_timestamp(micros)::DATE AS day FROM usable_readings WHERE alerting)
WINDOW today AS (PARTITION BY niveau_alerte, day),
  week AS (PARTITION BY niveau_alerte ORDER BY day
    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
