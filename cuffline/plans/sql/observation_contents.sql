-- uses: usable_readings, accepted_patients
SELECT 'obs-' || reading_id AS id, 'Patient/' || id_patient AS subject_reference,
  nom_complet AS subject_display, 'Practitioner/' || id_praticien AS performer_reference,
  nom_praticien AS performer_display,
  replace(strftime(measured_utc, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
    AS effective_date_time,
  systolique, diastolique, coalesce(niveau_stress, 5) AS niveau_stress, age, genre_court,
    groupe_age,
  imc, poids, taille
FROM usable_readings
JOIN accepted_patients USING (id_patient) LEFT JOIN practitioners USING (id_praticien)
