-- uses: restored_seeds AS crisis_seeds, crisis_walk
SELECT id_patient, make_timestamptz(started::BIGINT) AS started_at, duration AS planned_seconds,
  count(*) FILTER (event = 'START') OVER (PARTITION BY id_patient) = 0 AS restored,
  received_at AS last_reading_at
FROM (FROM crisis_walk UNION ALL BY NAME SELECT *, 0 AS n FROM crisis_seeds)
QUALIFY n = max(n) OVER (PARTITION BY id_patient) AND in_crisis
