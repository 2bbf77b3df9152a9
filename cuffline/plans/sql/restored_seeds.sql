-- uses: usable_readings, restore_crisis_states, accepted_patients
SELECT id_patient, compteur_mesures_anormales AS counter, ts_debut_crise * 1e6 AS started,
  duree_crise_secondes AS duration, en_crise AS in_crisis, NULL AS memory
FROM restore_crisis_states SEMI JOIN accepted_patients USING (id_patient)
