-- uses: restored_seeds AS crisis_seeds, crisis_walk
WITH clocks AS (
  SELECT snapshot, until, greatest(TIMESTAMPTZ '2026-02-23 00:00:00Z',
    (SELECT max(received_at) FROM bp_readings WHERE received_at < until)) AS clock
  FROM (VALUES (1, TIMESTAMPTZ '2026-02-23 12:00:00Z'), (2, TIMESTAMPTZ '2026-03-02 12:00:00Z'),
    (3, TIMESTAMPTZ 'infinity'), (4, TIMESTAMPTZ 'infinity')) AS look_ins(snapshot, until)),
saves AS (
  SELECT snapshot, clock, n, 'crisis:state:' || id_patient AS state_key,
    if(snapshot = 4, clock, received_at) AS saved_at, in_crisis AS en_crise,
    counter AS compteur_mesures_anormales,
    if(bool_or(event IN ('START', 'END')) OVER (PARTITION BY snapshot, id_patient) AND NOT in_crisis,
      NULL, started / 1e6) AS ts_debut_crise,
    duration AS duree_crise_secondes
  FROM (FROM crisis_walk UNION ALL BY NAME SELECT *, 0 AS n FROM crisis_seeds), clocks
  WHERE snapshot = 4 OR received_at < until
    AND (event IN ('START', 'END', 'COUNT') OR event = 'NORMAL' AND counter_before > 0))
SELECT * EXCLUDE (clock, n)
FROM (FROM saves UNION ALL BY NAME
  SELECT snapshot, clock, -1 AS n, state_key, saved_at FROM crisis_states, clocks)
QUALIFY n = max(n) OVER (PARTITION BY snapshot, state_key) AND saved_at + INTERVAL 24 HOURS > clock
