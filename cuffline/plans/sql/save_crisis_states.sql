-- uses: restored_seeds AS crisis_seeds, crisis_walk
WITH saves AS (
  SELECT *, 'crisis:state:' || id_patient AS state_key,
    if(bool_or(event IN ('START', 'END')) OVER (PARTITION BY id_patient) AND NOT in_crisis,
      NULL, started / 1e6) AS ts_debut_crise
  FROM crisis_walk
  WHERE event IN ('START', 'END', 'COUNT') OR event = 'NORMAL' AND counter_before > 0
  QUALIFY n = max(n) OVER (PARTITION BY id_patient))
SELECT state_key,
  CASE WHEN n IS NULL THEN 'kept' WHEN state_json IS NULL
    THEN 'inserted' ELSE 'updated' END AS action,
  coalesce(received_at, store.saved_at) AS saved_at,
  coalesce(received_at, store.saved_at) + INTERVAL 24 HOURS
    <= (SELECT max(received_at) FROM bp_readings) AS expired,
  in_crisis AS en_crise, counter AS compteur_mesures_anormales,
  ts_debut_crise, duration AS duree_crise_secondes
FROM crisis_states store FULL JOIN saves USING (state_key)
