-- uses: judged_messages, records, abnormal_records
SELECT msg_partition, m.received_at, valid, r.alerting, r.categorie = 'NORMALE' AS normal,
  is_indexed, a.id IS NOT NULL AND failed_field IS NULL AS accepted, failed_field
FROM judged_messages m
LEFT JOIN records r USING (msg_partition, msg_offset)
LEFT JOIN abnormal_records a USING (msg_partition, msg_offset)
