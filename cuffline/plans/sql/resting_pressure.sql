-- uses: usable_readings
SELECT reading_id, id_patient, systolique - if(age < 18, 4, 6) * wave AS detrended_sys,
  diastolique - if(age < 18, 2, 3) * wave AS detrended_dia,
  detrended_sys - impact AS resting_sys, detrended_dia - 0.45 * impact AS resting_dia
FROM usable_readings LEFT JOIN patient_profiles USING (id_patient)
