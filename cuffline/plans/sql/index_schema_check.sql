-- uses: records, readable_dates
SELECT msg_partition, msg_offset, id, e.instant AS effective_at, i.instant AS issued_at,
  try_cast(r.age_patient AS INT) AS age_patient, try_cast(r.niveau_stress AS INT) AS niveau_stress,
  CASE WHEN dateTimeEffective IS NOT NULL AND e.instant IS NULL THEN 'dateTimeEffective'
       WHEN dateEmise IS NOT NULL AND i.instant IS NULL THEN 'dateEmise'
       WHEN try_cast(r.age_patient AS INT) IS NULL THEN 'age_patient'
       WHEN try_cast(r.niveau_stress AS INT) IS NULL THEN 'niveau_stress' END AS failed_field
FROM records r
LEFT JOIN readable_dates e ON e.text = dateTimeEffective
LEFT JOIN readable_dates i ON i.text = dateEmise
WHERE categorie <> 'NORMALE'
