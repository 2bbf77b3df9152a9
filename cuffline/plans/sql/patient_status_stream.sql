-- uses: usable_readings
SELECT id_patient, reading_id, measured_at, id_praticien,
  systolique || '/' || diastolique AS lecture_pa, categorie, niveau_alerte
FROM usable_readings
QUALIFY row_number() OVER (PARTITION BY id_patient ORDER BY measured_at DESC, reading_id DESC) = 1
