-- uses: usable_readings
SELECT DISTINCT id_patient, 0 AS counter, NULL AS started, 45 AS duration, false AS in_crisis,
  NULL AS memory
FROM usable_readings
