-- uses: message_outcomes
WITH timed AS (
  SELECT *, (epoch_us(received_at) // 5000000 + 1) * 5 AS ends,
    min(epoch_us(received_at)) OVER () AS began
  FROM message_outcomes)
SELECT DISTINCT to_timestamp(ends) AS ts, 'router' AS id_groupe, count(*) OVER so_far AS consommes,
  count(*) FILTER (valid) OVER so_far AS valides,
  count(*) FILTER (accepted) OVER so_far AS indexes_bulk,
  count(failed_field) OVER so_far AS indexes_failed,
  count(*) FILTER (normal) OVER so_far AS archives_normal,
  count(*) FILTER (alerting) OVER so_far AS alertes,
  consommes - valides AS erreurs, 0::BIGINT AS retries, consommes - valides AS dlq,
  round_even(round(1000 * consommes / greatest(1, (ends * 1000000 - began) / 1e6), 9), 0) / 1000
    AS debit_msg_par_sec
FROM timed WINDOW so_far AS (ORDER BY ends)
