-- uses: calm_seeds AS crisis_seeds, crisis_walk
SELECT reading_id, id_patient, received_at >= TIMESTAMPTZ '2026-03-05 00:00:00+00' AS is_test,
  EXISTS (FROM crisis_walk s WHERE s.event = 'START' AND s.id_patient = r.id_patient
    AND s.n > r.n AND s.micros <= r.micros + 60000000) AS label
FROM crisis_walk r WHERE event = 'NORMAL'
