-- uses: parsed_messages, extract_references, extract_pressures
WITH series AS (
  SELECT msg_partition, msg_offset, id_patient, trunc(systolique)::INT AS pression_systolique,
    if(count(*) OVER earlier = 3, avg(trunc(systolique)) OVER earlier, NULL) AS previous_mean
  FROM extract_references
  JOIN extract_pressures USING (msg_partition, msg_offset)
  JOIN parsed_messages USING (msg_partition, msg_offset)
  WINDOW earlier AS (
    PARTITION BY id_patient ORDER BY arrival ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN pression_systolique > previous_mean + 5 THEN 'AUGMENTE'
               WHEN pression_systolique < previous_mean - 5 THEN 'DIMINUE'
               ELSE 'STABLE' END AS indicateur_tendance
FROM series
