-- uses: abnormal_records
SELECT * FROM (
  SELECT unnest([
      if(categorie = 'HYPOTENSION', 'category', NULL),
      if(niveau_alerte = 'CRITIQUE', 'level', NULL),
      if(id_patient = 'patient-1820d501', 'patient', NULL),
      if(id_praticien = 'praticien-101' AND niveau_alerte IN ('ELEVE', 'CRITIQUE'),
        'practitioner_and_level', NULL)]) AS filter_name,
    index_name, id, id_patient, id_praticien, lecture_pa, categorie_pression_arterielle,
    niveau_alerte
  FROM abnormal_records WHERE is_indexed)
WHERE filter_name IS NOT NULL
