-- uses: records
SELECT id_praticien, p.id_praticien IS NOT NULL AS listed, nom_praticien,
  count(id) AS observations, count(DISTINCT nullif(id_patient, '')) AS patients,
  count(*) FILTER (alerting) AS alerts, count(*) FILTER (niveau_alerte = 'CRITIQUE') AS critical,
  avg(alerting::INT) AS alert_share
FROM (SELECT * REPLACE (coalesce(id_praticien, '') AS id_praticien) FROM records)
FULL JOIN practitioners p USING (id_praticien) GROUP BY ALL
