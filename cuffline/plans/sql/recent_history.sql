-- uses: records
SELECT id_patient,
  list_reverse(list(pression_systolique ORDER BY arrival DESC)[1:100]) AS history,
  count(*) AS observations, max(received_at) AS last_at,
  (history[-1] + history[-2] + history[-3]) / 3 AS next_reference
FROM records GROUP BY id_patient
