WITH parsed AS (
  SELECT *, if(json_valid(state_json), state_json, NULL)::JSON AS doc,
    ['BIGINT', 'UBIGINT'] AS integers, ['BIGINT', 'UBIGINT', 'DOUBLE'] AS numbers
  FROM crisis_states WHERE starts_with(state_key, 'crisis:state:'))
SELECT state_key[14:] AS id_patient, saved_at + INTERVAL 24 HOURS AS expires_at,
  expires_at > TIMESTAMPTZ '2026-02-23 00:00:00+00' AS live,
  (json_extract(doc, '$.en_crise')::VARCHAR = 'true') IS TRUE AS in_crisis,
  if(json_type(doc, '$.compteur_mesures_anormales') IN integers,
    doc ->> '$.compteur_mesures_anormales', '0')::BIGINT AS counter,
  if(json_type(doc, '$.ts_debut_crise') IN numbers, doc ->> '$.ts_debut_crise', NULL)::DOUBLE
    AS since,
  if(json_type(doc, '$.duree_crise_secondes') IN numbers,
    doc ->> '$.duree_crise_secondes', '45')::DOUBLE AS duration,
  (json_type(doc) = 'OBJECT' AND NOT (in_crisis AND since IS NULL)) IS TRUE AS readable
FROM parsed
