-- uses: judged_messages
WITH picked AS (
  SELECT *, coalesce(doc ->> '$.subject.reference', doc ->> '$.subject[0].reference', '')
    AS subject,
    coalesce(json_extract(doc, '$.performer[0]'), json_extract(doc, '$.performer')) AS who
  FROM judged_messages WHERE valid)
SELECT msg_partition, msg_offset, split_part(subject, '/', -1) AS id_patient,
  if(json_type(who, '$.reference') = 'VARCHAR', who ->> '$.reference', NULL) AS executant_reference,
  if(json_type(who, '$.display') = 'VARCHAR', who ->> '$.display', NULL) AS executant_display,
  string_split(executant_reference, '/')[-1] AS id_praticien,
  if(id_patient = '', id, id_patient) AS routing_key
FROM picked
