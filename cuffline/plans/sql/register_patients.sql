WITH repaired AS (
  SELECT * REPLACE (if(moyenne_dia >= moyenne_sys - 15, moyenne_sys - 20, moyenne_dia)
    AS moyenne_dia),
    prenom || nom || genre || age IS NULL
      OR list_bool_or([isnan(x) IS NOT FALSE FOR x IN [imc, taille, moyenne_sys, moyenne_dia]])
        AS gaps,
    greatest(1.4, least(2.1, taille)) AS height, round_even(imc, 1) AS bmi
  FROM patient_profiles),
judged AS (
  SELECT *, CASE WHEN gaps THEN 'missing' WHEN age NOT BETWEEN 0 AND 150 THEN 'age'
    WHEN bmi NOT BETWEEN 10 AND 60 THEN 'imc'
    WHEN moyenne_sys NOT BETWEEN 70 AND 240 THEN 'moyenne_sys'
    WHEN moyenne_dia NOT BETWEEN 40 AND 140 THEN 'moyenne_dia' END AS reason
  FROM repaired)
SELECT id_patient, reason, prenom || ' ' || nom AS nom_complet,
  if(genre = 'homme', 'H', 'F') AS genre_court, age,
  CASE WHEN age < 18 THEN 'jeune' WHEN age < 65 THEN 'adulte' ELSE 'senior' END AS groupe_age,
  bmi AS imc, round_even(height, 2) AS taille,
  round_even(greatest(40, least(200, judged.imc * height ** 2)), 1) AS poids, moyenne_sys,
    moyenne_dia
FROM judged WHERE reason IS NULL
UNION ALL BY NAME SELECT id_patient, reason FROM judged WHERE reason IS NOT NULL
