-- uses: parsed_messages
SELECT msg_partition, msg_offset, msg_key, received_at, kind,
  doc ->> '$.resourceType' AS resource_type, doc ->> '$.id' AS id, doc ->> '$.status' AS status,
  doc ->> '$.effectiveDateTime' AS effective, doc ->> '$.issued' AS issued
FROM parsed_messages
