-- uses: consumer_look_ins, records, abnormal_records
WITH entries AS (
  FROM records JOIN consumer_look_ins ON received_at < until WHERE categorie = 'NORMALE'
  UNION ALL BY NAME
  FROM abnormal_records JOIN consumer_look_ins ON received_at < until WHERE failed_field IS NULL
  QUALIFY arrival = max(arrival) OVER (PARTITION BY number, day, id)),
matching AS (
  SELECT *, number AS refresh, unnest(list_distinct(['none',
    if(categorie = 'HYPOTENSION', 'category', NULL),
    if(niveau_alerte = 'CRITIQUE', 'level', NULL),
    if(id_patient = 'patient-1820d501', 'patient', NULL),
    if(id_praticien = 'praticien-101' AND niveau_alerte IN ('ELEVE', 'CRITIQUE'),
      'practitioner_and_level', NULL)])) AS filter_name
  FROM entries),
hours AS (
  SELECT refresh, filter_name,
    make_timestamptz(epoch_us(received_at) // 3600000000 * 3600000000) AS ts,
    avg(pression_systolique) AS systolic, avg(pression_diastolique) AS diastolic,
    count(*) FILTER (categorie = 'NORMALE') AS normal,
    count(*) FILTER (categorie != 'NORMALE') AS abnormal
  FROM matching GROUP BY ALL)
SELECT refresh, filter_name, 'alerts' AS panel,
  row_number() OVER (PARTITION BY refresh, filter_name ORDER BY arrival DESC)::INT AS position,
  received_at AS ts, id, id_patient, id_praticien, categorie,
  pression_systolique::DOUBLE AS systolic, pression_diastolique::DOUBLE AS diastolic
FROM matching WHERE alerting QUALIFY position <= 100
UNION ALL BY NAME
SELECT *, 'hours' AS panel,
  row_number() OVER (PARTITION BY refresh, filter_name ORDER BY ts DESC)::INT AS position
FROM hours
