-- uses: records, abnormal_records
WITH entries AS (
  SELECT *, 'archive' AS store FROM records WHERE categorie = 'NORMALE'
  UNION ALL BY NAME SELECT *, 'index' AS store FROM abnormal_records WHERE is_indexed)
SELECT id, store, id_patient, horodatageIngestion, pression_systolique, pression_diastolique,
  categorie_pression_arterielle,
  count(*) FILTER (store = 'archive') OVER (PARTITION BY id) AS archive_lines,
  count(*) FILTER (store = 'index') OVER (PARTITION BY id) AS index_documents
FROM entries
QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY received_at DESC, store = 'index' DESC,
  pression_systolique DESC, pression_diastolique DESC, id_patient DESC)
