-- uses: parsed_messages, message_elements, extract_pressures
WITH void AS (SELECT unnest(['null', 'false', '0', '0.0', '""', '[]', '{}'])),
mistyped AS (
  SELECT DISTINCT msg_partition, msg_offset, true AS bad_url
  FROM message_elements
  WHERE member = 'extension' AND url IS NULL
    AND json_extract(item, '$.url')::VARCHAR NOT IN (FROM void)),
judged AS (
  SELECT msg_partition, msg_offset,
    CASE WHEN kind <> 'object' THEN kind
         WHEN (doc ->> '$.resourceType') IS DISTINCT FROM 'Observation' THEN 'type'
         WHEN coalesce(json_extract(doc, '$.id')::VARCHAR, 'null') IN (FROM void) THEN 'id'
         WHEN systolique IS NULL OR diastolique IS NULL THEN 'comp'
         WHEN systolique NOT BETWEEN 70 AND 240 OR diastolique NOT BETWEEN 40 AND 140 THEN 'range'
         WHEN diastolique >= systolique - 15 THEN 'gap'
         WHEN bad_url OR json_type(doc, '$.subject.reference') <> 'VARCHAR'
           OR json_type(doc, '$.subject[0].reference') <> 'VARCHAR' THEN 'enrich' END AS reason
  FROM parsed_messages
  LEFT JOIN extract_pressures USING (msg_partition, msg_offset)
  LEFT JOIN mistyped USING (msg_partition, msg_offset))
SELECT msg_partition, msg_offset, reason IS NULL AS valid, reason FROM judged
