-- uses: parsed_messages, message_elements
WITH components AS (
  SELECT *, coalesce(item ->> '$.code.coding[0].code', item ->> '$.code.coding.code') AS code
  FROM message_elements WHERE member = 'component')
SELECT msg_partition, msg_offset,
  arg_max(number, place) FILTER (code = '8480-6') AS systolique,
  arg_max(number, place) FILTER (code = '8462-4') AS diastolique
FROM parsed_messages LEFT JOIN components USING (msg_partition, msg_offset)
WHERE kind = 'object'
GROUP BY ALL
