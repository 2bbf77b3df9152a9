-- uses: message_outcomes
SELECT count(*) AS consommes, count(*) FILTER (valid) AS valides,
  count(*) FILTER (accepted) AS indexes_bulk, count(failed_field) AS indexes_failed,
  count(*) FILTER (normal) AS archives_normal, count(*) FILTER (alerting) AS alertes,
  count(*) FILTER (NOT valid) AS erreurs, erreurs AS dlq,
  greatest(1, (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6) AS duree_secondes,
  consommes / duree_secondes AS debit_msg_par_sec
FROM message_outcomes
