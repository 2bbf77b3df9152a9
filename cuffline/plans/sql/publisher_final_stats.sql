-- uses: restored_seeds AS crisis_seeds, crisis_walk
SELECT count(*) AS observations_envoyees, count(*) FILTER (event = 'START') AS crises_declenchees,
  count(*) FILTER (event = 'END') AS crises_terminees,
  greatest(1, (max(micros) - min(micros)) / 1e6) AS duree_secondes,
  observations_envoyees / duree_secondes AS debit_msg_par_sec
FROM crisis_walk
