-- uses: screen_readings
WITH gaps AS (
  SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER own AS gap
  FROM screen_readings JOIN (SELECT DISTINCT reading_id, received_at FROM bp_readings)
    USING (reading_id)
  WINDOW own AS (PARTITION BY id_patient ORDER BY received_at, reading_id)),
numbered AS (
  SELECT *,
    count(*) FILTER (gap >= 60000000) OVER (PARTITION BY id_patient ORDER BY received_at) AS number
  FROM gaps)
SELECT id_patient, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS readings,
  count(reason) AS unusable, avg(systolique) FILTER (usable) AS mean_sys,
  max(systolique) FILTER (usable) AS max_sys
FROM numbered GROUP BY id_patient, number
