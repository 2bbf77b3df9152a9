-- uses: usable_readings
SELECT reading_id, id_patient, systolique || '/' || diastolique AS lecture_pa, categorie,
  type_anomalie, anomalie_detectee, score_risque, niveau_alerte
FROM usable_readings
