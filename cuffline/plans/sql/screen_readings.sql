SELECT * EXCLUDE (reason), reason IS NULL AS usable, reason FROM (
  SELECT reading_id, id_patient, systolique, diastolique, count(*) AS copies,
    CASE WHEN coalesce(systolique, 0) = 0 OR coalesce(diastolique, 0) = 0 THEN 'missing'
         WHEN systolique NOT BETWEEN 70 AND 240 OR diastolique NOT BETWEEN 40 AND 140 THEN 'range'
         WHEN diastolique >= systolique - 15 THEN 'gap' END AS reason
  FROM bp_readings GROUP BY ALL)
