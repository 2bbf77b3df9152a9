-- uses: usable_readings
WITH islands AS (
  SELECT *, n - row_number() OVER (PARTITION BY id_patient ORDER BY n) AS island
  FROM usable_readings WHERE high)
SELECT arg_min(reading_id, n) AS first_reading_id, id_patient,
  arg_max(reading_id, n) AS last_reading_id, min(received_at) AS first_at,
  max(received_at) AS last_at, count(*) AS readings, max(systolique) AS peak_systolique,
  count(*) >= 3 AS sustained
FROM islands GROUP BY id_patient, island
