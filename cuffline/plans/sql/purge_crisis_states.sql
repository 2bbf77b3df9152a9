SELECT state_key, state_json, saved_at FROM crisis_states
WHERE NOT starts_with(state_key, 'crisis:state:')
  OR saved_at > TIMESTAMPTZ '2026-02-22 00:00:00+00'
  AND state_key IN (SELECT 'crisis:state:' || id_patient FROM patient_profiles)
