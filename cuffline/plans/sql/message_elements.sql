-- uses: parsed_messages
WITH members AS (
  SELECT msg_partition, msg_offset, unnest(['component', 'extension']) AS member,
    unnest([json_extract(doc, '$.component'), json_extract(doc, '$.extension')]) AS value
  FROM parsed_messages),
lists AS (
  SELECT *, CASE json_type(value) WHEN 'ARRAY' THEN json_extract(value, '$[*]')
                                  WHEN 'OBJECT' THEN [value] END AS items
  FROM members),
elements AS (
  SELECT msg_partition, msg_offset, member, unnest(items) AS item,
    generate_subscripts(items, 1) AS place
  FROM lists)
SELECT *,
  json_extract(item, if(member = 'component', '$.valueQuantity.value', '$.valueDecimal')) AS slot,
  CASE WHEN json_type(slot) = 'BOOLEAN' THEN slot::BOOLEAN::DOUBLE
       WHEN regexp_full_match(slot ->> '$', '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
       THEN (slot ->> '$')::DOUBLE END AS number,
  if(json_type(item, '$.url') = 'VARCHAR', item ->> '$.url', NULL) AS url
FROM elements
WHERE json_type(item) = 'OBJECT'
