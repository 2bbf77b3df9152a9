-- uses: consumer_look_ins
WITH reached AS (
  SELECT number, msg_partition,
    last(msg_offset ORDER BY received_at, msg_offset) FILTER (received_at < until)
      AS committed_offset,
    count(*) FILTER (received_at < until) AS handled
  FROM observation_messages, consumer_look_ins GROUP BY ALL)
SELECT number AS delivery, msg_partition, 'router' AS group_id, committed_offset, handled,
  count(*) FILTER (committed_offset IS NULL OR msg_offset > committed_offset) AS pending
FROM reached JOIN observation_messages USING (msg_partition) GROUP BY ALL
