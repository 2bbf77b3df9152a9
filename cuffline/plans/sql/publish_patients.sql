-- uses: accepted_patients
SELECT id_patient AS msg_key,
  to_json({'resourceType': 'Patient', 'id': id_patient,
    'identifier': [{'system': 'http://example.org/fhir/identifiers/patients', 'value': id_patient}],
    'name': [{'use': 'official', 'family': nom, 'given': [prenom]}],
    'gender': genre, 'birthDate': (2026 - age) || '-01-01'})::VARCHAR AS msg_value,
  'Patient' AS resource_type, id_patient AS identifier_value, nom AS family, [prenom] AS given,
  genre AS gender, (2026 - age) || '-01-01' AS birth_date
FROM patient_profiles SEMI JOIN accepted_patients USING (id_patient)
