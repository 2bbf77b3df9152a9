-- uses: judged_messages, records, abnormal_records
SELECT sink, msg_partition, msg_offset, sink_key, day, categorie, indicateur_tendance AS tendance,
  reason
FROM (
  SELECT 'validated' AS sink, routing_key AS sink_key, * FROM records
  UNION ALL BY NAME SELECT 'alerts' AS sink, routing_key AS sink_key, * FROM records WHERE alerting
  UNION ALL BY NAME
  SELECT 'archive' AS sink, id AS sink_key, * FROM records WHERE categorie = 'NORMALE'
  UNION ALL BY NAME SELECT 'index' AS sink, id AS sink_key, * FROM abnormal_records WHERE is_indexed
  UNION ALL BY NAME
  SELECT 'index_rejects' AS sink, id AS sink_key, * FROM abnormal_records
    WHERE failed_field NOT NULL
  UNION ALL BY NAME
  SELECT 'dead_letters' AS sink, 'dlq' AS sink_key, * FROM judged_messages WHERE NOT valid)
