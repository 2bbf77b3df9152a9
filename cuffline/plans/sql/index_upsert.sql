-- uses: abnormal_records
SELECT index_name, id, msg_partition, msg_offset, horodatageIngestion, effective_at, statut,
  id_patient, lecture_pa, categorie_pression_arterielle, niveau_alerte, score_risque,
  indicateur_tendance
FROM abnormal_records WHERE is_indexed
