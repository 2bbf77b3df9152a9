-- uses: judged_messages, extract_pressures
SELECT msg_partition, msg_offset, received_at AS ts_echec, reason,
  CASE reason WHEN 'json' THEN 'decodage_json_echoue' WHEN 'enrich' THEN 'enrichissement_echoue'
              ELSE 'validation_echouee' END AS stage,
  stage || ': ' || CASE reason
    WHEN 'json' THEN concat_ws(': it is malformed or beyond a limit of the parser, such as ',
      'the value could not be read as exactly one JSON value',
      CASE WHEN strlen(msg_value) > 16000000 THEN 'a parsed size of over 128 MiB'
           WHEN list_max([length(run) FOR run IN regexp_extract_all(msg_value, '[0-9.]+')]) >= 99990
             THEN 'a number of over 100,000 digits'
           WHEN len(regexp_extract_all(msg_value, '[\[{]')) > 999 THEN 'nesting of over 999 levels'
           WHEN length(msg_value) > 50000 THEN 'a member name of over 50,000 characters' END)
    WHEN 'not_object' THEN 'the value is not a JSON object'
    WHEN 'type' THEN 'the resource is not an Observation'
    WHEN 'id' THEN 'the observation has no id'
    WHEN 'comp' THEN 'the systolic or the diastolic pressure is missing'
    WHEN 'range' THEN 'the pressures are implausible: ' || systolique || '/' || diastolique
    WHEN 'gap' THEN 'the pressures are too close together: ' || systolique || '/' || diastolique
    ELSE 'an extension url or the subject reference is no string' END AS raison,
  topic AS topic_original, nullif(msg_key, '') AS cle, msg_value AS valeur
FROM judged_messages LEFT JOIN extract_pressures USING (msg_partition, msg_offset)
WHERE NOT valid
