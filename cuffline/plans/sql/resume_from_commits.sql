-- uses: judged_messages, records, group_positions
SELECT msg_partition, msg_offset, reason, r.id, id_patient, categorie,
  CASE WHEN NOT valid THEN NULL WHEN count(*) OVER earlier < 3 THEN 'STABLE'
       WHEN pression_systolique > avg(pression_systolique) OVER earlier + 5 THEN 'AUGMENTE'
       WHEN pression_systolique < avg(pression_systolique) OVER earlier - 5 THEN 'DIMINUE'
       ELSE 'STABLE' END AS tendance
FROM judged_messages m
LEFT JOIN records r USING (msg_partition, msg_offset)
LEFT JOIN (FROM group_positions WHERE group_id = 'router') USING (msg_partition)
WHERE committed_offset IS NULL OR msg_offset > committed_offset
WINDOW earlier AS (
  PARTITION BY id_patient ORDER BY m.arrival ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
