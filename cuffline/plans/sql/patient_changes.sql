WITH parsed AS (
  SELECT *, if(json_valid(msg_value), msg_value, NULL)::JSON AS doc,
    [item FOR item IN json_extract(doc, '$.name[*]') IF json_type(item) = 'OBJECT'] AS names
  FROM patient_messages),
named AS (
  SELECT *, coalesce([item FOR item IN names IF (item ->> '$.use') = 'official'][1], names[1])
    AS name
  FROM parsed)
SELECT msg_key AS id_patient, received_at, msg_value IS NULL AS deleted,
  row_number() OVER (ORDER BY received_at, msg_partition, msg_offset) AS arrival,
  if(json_type(name, '$.given[0]') = 'VARCHAR', name ->> '$.given[0]', NULL) AS prenom,
  if(json_type(name, '$.family') = 'VARCHAR', name ->> '$.family', NULL) AS nom,
  if(json_type(doc, '$.gender') = 'VARCHAR', doc ->> '$.gender', NULL) AS gender,
  if(json_type(doc, '$.birthDate') = 'VARCHAR', doc ->> '$.birthDate', NULL) AS birth_date
FROM named
WHERE msg_key IS NOT NULL AND (msg_value IS NULL OR (doc ->> '$.resourceType') = 'Patient')
