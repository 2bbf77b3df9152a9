-- uses: calm_seeds AS crisis_seeds, crisis_walk
WITH numbered AS (
  SELECT *, count(*) FILTER (event = 'START') OVER (PARTITION BY id_patient ORDER BY n)
    AS episode_no
  FROM crisis_walk WHERE event IN ('START', 'IN', 'END'))
SELECT first(reading_id ORDER BY n) AS start_reading_id, id_patient,
  first(id_praticien ORDER BY n) AS id_praticien, episode_no, min(received_at) AS started_at,
  min(duration) AS planned_seconds, max(received_at) FILTER (event = 'END') AS ended_at,
  ended_at IS NULL AS still_open, count(*) FILTER (in_crisis) AS flagged_readings,
  max(systolique) FILTER (in_crisis) AS peak_systolique,
  max(diastolique) FILTER (in_crisis) AS peak_diastolique
FROM numbered GROUP BY id_patient, episode_no
