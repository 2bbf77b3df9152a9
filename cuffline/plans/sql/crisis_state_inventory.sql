-- uses: saved_states
SELECT id_patient, expires_at,
  id_patient IN (SELECT id_patient FROM patient_profiles) AS registered,
  readable AND in_crisis AS en_crise,
  en_crise AND since + duration <= epoch(TIMESTAMP '2026-02-23') AS overdue
FROM saved_states WHERE live
