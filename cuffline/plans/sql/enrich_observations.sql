-- uses: decode_messages, extract_patient_context, systolic_trend, category_grid
WITH adjusted AS (
  SELECT *,
    [0, 0, 2, 4, 6, 9, 12, 15, 18, 21][greatest(1, least(10, niveau_stress))]::DOUBLE AS impact,
    least(240, systolique + impact) AS sys,
    least(140, diastolique + impact / 2, sys - 15) AS dia
  FROM systolic_trend
  JOIN extract_references USING (msg_partition, msg_offset, id_patient)
  JOIN extract_pressures USING (msg_partition, msg_offset)
  JOIN extract_patient_context USING (msg_partition, msg_offset)
  JOIN decode_messages USING (msg_partition, msg_offset))
SELECT msg_partition, msg_offset, routing_key, id, resource_type AS typeRessource, status AS statut,
  effective AS dateTimeEffective, issued AS dateEmise, received_at AS horodatageIngestion,
  id_patient, nom_patient, prenom_patient, nom_famille_patient, genre_patient, age_patient,
  groupe_age_patient, imc_patient, poids_patient, taille_patient,
  {'reference': executant_reference, 'display': executant_display} AS executant,
  pression_systolique, trunc(diastolique)::INT AS pression_diastolique,
  sys AS pression_systolique_ajustee, dia AS pression_diastolique_ajustee,
  pression_systolique || '/' || pression_diastolique AS lecture_pa,
  niveau_stress, impact AS impact_stress_systolique, categorie AS categorie_pression_arterielle,
  type_anomalie, anomalie_detectee, score_risque, niveau_alerte, indicateur_tendance,
  msg_value AS observation_complete
FROM adjusted
JOIN observation_messages USING (msg_partition, msg_offset, received_at)
JOIN category_grid ON s = floor(sys) AND d = floor(dia)
