-- uses: judged_messages
SELECT item.key AS member,
  CASE WHEN item.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
       WHEN item.type = 'VARCHAR' THEN 'string' ELSE lower(item.type) END AS json_type,
  count(*) AS messages, count(reason) AS rejected,
  min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
FROM judged_messages, LATERAL json_each(doc) item GROUP BY ALL
