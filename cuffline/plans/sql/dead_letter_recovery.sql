-- uses: judged_messages
SELECT bad.msg_partition, bad.msg_offset, bad.id, bad.reason, good.id IS NOT NULL AS recovered,
  good.msg_partition AS replacement_partition, good.msg_offset AS replacement_offset,
  (epoch_us(good.received_at) - epoch_us(bad.received_at)) / 1e6 AS wait_seconds
FROM judged_messages bad
ASOF LEFT JOIN (FROM judged_messages WHERE valid) good
  ON bad.id = good.id AND bad.arrival < good.arrival
WHERE bad.reason IN ('type', 'comp', 'range', 'gap', 'enrich') AND bad.id <> ''
