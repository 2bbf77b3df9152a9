-- uses: usable_readings
SELECT reading_id, id_patient, systolique, diastolique, level AS stress_level,
  systolique - diastolique AS pulse_pressure, (systolique + 2 * diastolique) / 3 AS mean_arterial,
  if(n > 3, systolique - avg(systolique) OVER earlier, 0) AS trend_delta,
  categorie AS label_categorie, anomalie_detectee AS label_anomalie, reading_id % 5 = 0 AS is_test
FROM usable_readings
WINDOW earlier AS (PARTITION BY id_patient ORDER BY n ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
