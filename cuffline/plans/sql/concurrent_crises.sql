-- uses: crisis_episodes
SELECT a.start_reading_id, a.id_praticien, a.started_at, count(b.started_at) AS running,
  if(a.id_praticien IS NULL, NULL, count(*) FILTER (a.id_praticien = b.id_praticien))
    AS running_same_practitioner
FROM crisis_episodes a LEFT JOIN crisis_episodes b ON b.started_at <= a.started_at
  AND (epoch_us(a.started_at) - epoch_us(b.started_at)) / 1e6 < b.planned_seconds
GROUP BY a.start_reading_id, a.id_praticien, a.started_at
