-- uses: judged_messages
WITH counted AS (
  SELECT *, count(*) OVER (PARTITION BY day) AS traffic,
    count(msg_key) OVER (PARTITION BY day, reason, msg_key) AS sent
  FROM judged_messages)
SELECT day, reason, count(*) AS rejected, count(*) / max(traffic) AS share,
  count(DISTINCT msg_key) AS senders, first(msg_key ORDER BY sent DESC, msg_key) AS top_sender
FROM counted WHERE NOT valid GROUP BY ALL
