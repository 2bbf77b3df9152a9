-- uses: group_positions
WITH seen AS (
  SELECT msg_partition, msg_offset, received_at,
    unnest((SELECT list(DISTINCT group_id) FROM consumer_commits)) AS group_id
  FROM observation_messages)
SELECT group_id, msg_partition, committed_offset, max(msg_offset) AS end_offset,
  count(*) FILTER ((msg_offset > committed_offset) IS NOT FALSE) AS pending,
  min(received_at) FILTER ((msg_offset > committed_offset) IS NOT FALSE) AS oldest_pending_at
FROM seen LEFT JOIN group_positions USING (group_id, msg_partition) GROUP BY ALL
