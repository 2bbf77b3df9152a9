-- uses: records, patient_changes, patient_directory
SELECT msg_partition, msg_offset, id, id_patient,
  CASE WHEN id_patient = '' THEN 'no_subject'
       WHEN id_patient IN (SELECT id_patient FROM patient_changes) THEN 'deleted'
       ELSE 'never_published' END AS cause,
  niveau_alerte, coalesce(msg_key IN (SELECT id_patient FROM patient_directory), false) AS key_known
FROM records WHERE id_patient = '' OR id_patient NOT IN (SELECT id_patient FROM patient_directory)
