-- uses: usable_readings, resting_pressure
WITH scores AS (
  SELECT *, (resting_sys - moyenne_sys) / ecart_type_sys AS x,
    (resting_dia - moyenne_dia) / ecart_type_dia AS y, correlation AS r
  FROM resting_pressure JOIN patient_profiles USING (id_patient)
  WHERE isfinite(moyenne_sys + moyenne_dia + ecart_type_sys + ecart_type_dia)
    AND ecart_type_sys > 0 AND ecart_type_dia > 0 AND abs(correlation) < 1)
SELECT reading_id, id_patient, resting_sys, resting_dia,
  (x * x - 2 * r * x * y + y * y) / (1 - r * r) AS distance2, niveau_alerte
FROM scores JOIN usable_readings USING (reading_id, id_patient) WHERE distance2 > 13.8
