-- uses: abnormal_records
SELECT id_patient, nom_patient, count(*) AS documents, max(received_at) AS last_at
FROM abnormal_records
WHERE is_indexed
  AND list_contains(regexp_extract_all(lower(nom_patient), '[\pL\pM\p{Nd}]+'), 'zélvane')
GROUP BY ALL
