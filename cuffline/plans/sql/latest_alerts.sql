-- uses: abnormal_records
SELECT (row_number() OVER (ORDER BY arrival DESC))::INT AS position, id, horodatageIngestion,
  id_patient, nom_patient, id_praticien, pression_systolique, pression_diastolique,
  categorie_pression_arterielle, niveau_alerte
FROM abnormal_records WHERE is_indexed AND alerting QUALIFY position <= 100
