-- uses: category_grid, usable_readings
SELECT m.categorie AS measured_categorie, a.categorie AS adjusted_categorie,
  CASE WHEN a.alerting > m.alerting THEN 'alert_created'
       WHEN a.alerting < m.alerting THEN 'alert_hidden' ELSE 'none' END AS effect,
  count(*) AS readings, count(DISTINCT id_patient) AS patients,
  count(*) / sum(count(*)) OVER (PARTITION BY m.categorie) AS share
FROM usable_readings a JOIN category_grid m ON s = systolique AND d = diastolique GROUP BY 1, 2, 3
