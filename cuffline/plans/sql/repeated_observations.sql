-- uses: records
SELECT id, count(*) AS deliveries, count(DISTINCT observation_complete) AS payloads,
  count(DISTINCT day) AS days, min(received_at) AS first_at, max(received_at) AS last_at,
  arg_min(categorie, arrival) AS first_categorie, arg_max(categorie, arrival) AS last_categorie,
  (first_categorie = 'NORMALE') <> (last_categorie = 'NORMALE') AS changed_store
FROM records GROUP BY id HAVING count(*) > 1
