-- uses: extract_references, patient_directory
SELECT msg_partition, msg_offset, r.id_patient, d.id_patient IS NOT NULL AS patient_known,
  prenom, nom, gender, birth_date, r.id_praticien,
  p.id_praticien IS NOT NULL AS practitioner_known, nom_praticien
FROM extract_references r
LEFT JOIN patient_directory d ON d.id_patient = nullif(r.id_patient, '')
LEFT JOIN practitioners p ON p.id_praticien = nullif(r.id_praticien, '')
