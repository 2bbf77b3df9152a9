-- uses: records
SELECT msg_partition, msg_offset, routing_key AS alert_key, received_at AS ts, id_patient,
  nom_patient, lecture_pa AS pa, categorie, type_anomalie, niveau_alerte, score_risque,
  indicateur_tendance AS tendance, niveau_stress
FROM records WHERE alerting
