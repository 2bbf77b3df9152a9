-- uses: restored_seeds AS crisis_seeds, crisis_walk
WITH timed AS (
  SELECT *, (micros // 10000000 + 1) * 10 AS ends, min(micros) OVER () AS began FROM crisis_walk)
SELECT DISTINCT to_timestamp(ends) AS ts, count(*) OVER so_far AS observations_envoyees,
  count(*) FILTER (event = 'START') OVER so_far AS crises_declenchees,
  count(*) FILTER (event = 'END') OVER so_far AS crises_terminees,
  round_even(round(1000 * observations_envoyees / greatest(1, (ends * 1000000 - began)
    / 1e6), 9), 0)
    / 1000 AS debit_msg_par_sec
FROM timed WINDOW so_far AS (ORDER BY ends)
