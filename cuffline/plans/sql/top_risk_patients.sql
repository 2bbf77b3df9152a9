-- uses: usable_readings
WITH pairs AS (
  SELECT id_praticien, id_patient, count(*) AS readings, count(*) FILTER (alerting) AS alerts,
    count(*) FILTER (niveau_alerte = 'CRITIQUE') AS critical, avg(score_risque) AS mean_risk
  FROM usable_readings WHERE id_praticien IS NOT NULL GROUP BY ALL)
SELECT id_praticien, (row_number() OVER worst_first)::INT AS position, * EXCLUDE (id_praticien)
FROM pairs WHERE alerts > 0
WINDOW worst_first AS (PARTITION BY id_praticien ORDER BY critical DESC, alerts DESC, id_patient)
QUALIFY position <= 5
