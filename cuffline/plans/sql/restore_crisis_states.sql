-- uses: saved_states
SELECT id_patient,
  CASE WHEN live IS NULL THEN 'absent' WHEN NOT live THEN 'expired'
       WHEN NOT readable THEN 'unreadable' ELSE 'restored' END AS status,
  if(status = 'restored', in_crisis, false) AS en_crise,
  if(status = 'restored', counter, 0) AS compteur_mesures_anormales,
  if(status = 'restored', since, NULL) AS ts_debut_crise,
  if(status = 'restored', duration, 45) AS duree_crise_secondes
FROM patient_profiles LEFT JOIN saved_states USING (id_patient)
