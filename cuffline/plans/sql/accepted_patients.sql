-- uses: register_patients
FROM register_patients WHERE reason IS NULL
