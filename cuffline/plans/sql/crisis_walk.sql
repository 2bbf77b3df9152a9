-- Steps through each patient's readings from their row in `crisis_seeds`.
WITH RECURSIVE walk AS (
  SELECT id_patient, 0::BIGINT AS n, NULL::BIGINT AS seen, '' AS event, 0::BIGINT AS counter_before,
    counter::BIGINT AS counter, started::BIGINT AS started, duration::DOUBLE AS duration, in_crisis,
    memory::DOUBLE AS memory
  FROM crisis_seeds
  UNION ALL
  SELECT id_patient, n, micros, outcome, counted,
    CASE WHEN outcome = 'IN' THEN counted WHEN outcome IN ('COUNT', 'START') THEN counted + 1
         ELSE 0 END,
    if(outcome = 'START', micros, started), if(outcome = 'START', hold, duration),
    outcome IN ('START', 'IN'), memory
  FROM (
    SELECT r.id_patient, r.n, micros, hold, started, duration, memory,
      ((micros - seen) / 1e6 >= memory) IS TRUE AS forgotten, if(forgotten, 0, counter) AS counted,
      CASE WHEN in_crisis AND NOT forgotten
        THEN if((micros - started) / 1e6 >= duration, 'END', 'IN')
           WHEN high THEN if(counted + 1 >= 3, 'START', 'COUNT') ELSE 'NORMAL' END AS outcome
    FROM walk JOIN usable_readings r ON r.id_patient = walk.id_patient AND r.n = walk.n + 1))
SELECT * FROM walk JOIN usable_readings USING (id_patient, n)
