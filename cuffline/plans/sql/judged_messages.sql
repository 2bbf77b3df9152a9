-- uses: parsed_messages, validate_observations
SELECT *, doc ->> '$.id' AS id
FROM parsed_messages JOIN validate_observations USING (msg_partition, msg_offset)
