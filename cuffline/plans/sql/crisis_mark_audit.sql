-- uses: records, message_elements
WITH marks AS (
  SELECT DISTINCT msg_partition, msg_offset, true AS mark FROM message_elements
  WHERE member = 'extension' AND url LIKE '%/crise-hypertensive'
    AND json_extract(item, '$.valueBoolean')::VARCHAR = 'true')
SELECT categorie, count(*) AS observations, count(mark) AS marked,
  count(DISTINCT id_patient) FILTER (mark AND id_patient <> '') AS marked_patients,
  marked / observations AS marked_share
FROM records LEFT JOIN marks USING (msg_partition, msg_offset) GROUP BY categorie
