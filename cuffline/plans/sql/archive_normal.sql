-- uses: enrich_observations
SELECT make_timestamp(epoch_us(horodatageIngestion))::DATE AS day,
  * EXCLUDE (msg_partition, msg_offset, routing_key, observation_complete)
FROM enrich_observations WHERE categorie_pression_arterielle = 'NORMALE'
