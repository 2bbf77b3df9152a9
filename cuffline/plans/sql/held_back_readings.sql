-- uses: screen_readings, register_patients
SELECT * FROM (
  SELECT reading_id, id_patient, received_at, systolique, diastolique,
    CASE WHEN NOT usable THEN s.reason WHEN p.id_patient IS NULL THEN 'unregistered'
         WHEN p.reason NOT NULL THEN 'refused' ELSE 'repeated' END AS reason,
    if(usable, p.reason, NULL) AS profile_reason,
    copies - (usable AND p.id_patient NOT NULL AND p.reason IS NULL)::INT AS held_rows
  FROM screen_readings s
  JOIN (SELECT DISTINCT reading_id, received_at FROM bp_readings) USING (reading_id)
  LEFT JOIN register_patients p USING (id_patient))
WHERE held_rows > 0
