-- uses: parsed_messages, enrich_observations
SELECT r.*, day, arrival, received_at, msg_key, categorie_pression_arterielle AS categorie,
  niveau_alerte IN ('MOYEN', 'ELEVE', 'CRITIQUE') AS alerting,
  string_split(executant.reference, '/')[-1] AS id_praticien
FROM enrich_observations r JOIN parsed_messages USING (msg_partition, msg_offset)
