-- uses: route_observations_stream
SELECT day, count(DISTINCT (msg_partition, msg_offset)) AS consumed,
  count(*) FILTER (sink = 'validated') AS validated, count(*) FILTER (sink = 'alerts') AS alerts,
  count(*) FILTER (sink = 'archive') AS archived, count(*) FILTER (sink = 'index') AS indexed,
  count(*) FILTER (sink = 'index_rejects') AS index_rejects,
  count(*) FILTER (sink = 'dead_letters') AS dead_letters,
  count(*) FILTER (sink = 'validated' AND tendance = 'AUGMENTE') AS rising
FROM route_observations_stream GROUP BY day
