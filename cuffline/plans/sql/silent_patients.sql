-- uses: usable_readings
WITH heard AS (
  SELECT id_patient, max(received_at) AS last_usable_at, arg_max(categorie, n) AS last_categorie
  FROM patient_profiles LEFT JOIN usable_readings USING (id_patient) GROUP BY id_patient),
unusable AS (FROM bp_readings ANTI JOIN usable_readings USING (reading_id))
SELECT id_patient, last_usable_at, last_categorie,
  count(DISTINCT reading_id) FILTER ((received_at > last_usable_at) IS NOT FALSE) AS unusable_since
FROM heard LEFT JOIN unusable USING (id_patient)
WHERE (last_usable_at + INTERVAL 24 HOURS > (SELECT max(received_at) FROM bp_readings)) IS NOT TRUE
GROUP BY ALL
