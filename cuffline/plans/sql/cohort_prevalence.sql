-- uses: usable_readings, accepted_patients
WITH marked AS (
  SELECT *, avg((type_anomalie = 'HYPERTENSION')::INT) OVER (PARTITION BY id_patient) > 0.5
    AS mostly
  FROM usable_readings JOIN accepted_patients USING (id_patient))
SELECT coalesce(m.groupe_age, 'ALL') AS groupe_age, coalesce(m.genre_court, 'ALL') AS genre_court,
  count(*) AS readings, count(DISTINCT id_patient) AS patients,
  count(DISTINCT id_patient) FILTER (mostly) AS hypertensive_patients,
  avg((type_anomalie = 'HYPERTENSION')::INT) AS hypertension_share,
  avg((type_anomalie = 'HYPOTENSION')::INT) AS hypotension_share
FROM marked m GROUP BY CUBE (m.groupe_age, m.genre_court)
