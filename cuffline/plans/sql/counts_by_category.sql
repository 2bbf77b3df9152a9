-- uses: records
SELECT coalesce(r.niveau_alerte, 'ALL') AS niveau_alerte, coalesce(r.categorie, 'ALL') AS categorie,
  count(*) AS observations, count(DISTINCT nullif(id_patient, '')) AS patients,
  count(*) / (SELECT count(*) FROM records) AS share, avg(score_risque) AS mean_risk
FROM records r GROUP BY ROLLUP (r.niveau_alerte, r.categorie)
