SELECT *,
  CASE WHEN json_valid(msg_value) IS NOT TRUE THEN 'json'
       WHEN json_type(msg_value) = 'OBJECT' THEN 'object' ELSE 'not_object' END AS kind,
  CASE WHEN kind = 'object' THEN msg_value::JSON END AS doc,
  make_timestamp(epoch_us(received_at))::DATE AS day,
  row_number() OVER (ORDER BY received_at, msg_partition, msg_offset) AS arrival
FROM observation_messages
