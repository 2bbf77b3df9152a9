-- uses: patient_changes
SELECT id_patient, prenom, nom, gender, birth_date, received_at AS updated_at
FROM patient_changes QUALIFY arrival = max(arrival) OVER (PARTITION BY id_patient) AND NOT deleted
