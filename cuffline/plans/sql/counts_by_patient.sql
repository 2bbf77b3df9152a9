-- uses: records
SELECT id_patient, count(*) AS observations,
  count(*) FILTER (categorie = 'NORMALE') AS normale,
  count(*) FILTER (categorie = 'ELEVEE') AS elevee,
  count(*) FILTER (categorie = 'HYPERTENSION_STADE_1') AS stade_1,
  count(*) FILTER (categorie = 'HYPERTENSION_STADE_2') AS stade_2,
  count(*) FILTER (categorie = 'CRISE_HYPERTENSIVE') AS crise,
  count(*) FILTER (categorie = 'HYPOTENSION') AS hypotension,
  max(score_risque) AS max_risk, arg_max(categorie, arrival) AS last_categorie,
  arg_max(indicateur_tendance, arrival) AS last_tendance,
  arg_max(lecture_pa, arrival) AS last_lecture_pa
FROM records GROUP BY id_patient
