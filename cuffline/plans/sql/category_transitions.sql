-- uses: usable_readings
WITH pairs AS (
  SELECT *, lag(categorie) OVER own AS from_categorie FROM usable_readings
  WINDOW own AS (PARTITION BY id_patient ORDER BY measured_at, reading_id)
  QUALIFY measured_utc <= lag(measured_utc) OVER own + INTERVAL 60 SECONDS)
SELECT from_categorie, categorie AS to_categorie, count(*) AS transitions,
  count(DISTINCT id_patient) AS patients,
  count(*) / sum(count(*)) OVER (PARTITION BY from_categorie) AS probability
FROM pairs GROUP BY 1, 2
