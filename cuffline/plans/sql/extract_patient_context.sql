-- uses: white_space, parsed_messages, message_elements
WITH extensions AS (
  SELECT *,
    if(json_type(item, '$.valueString') = 'VARCHAR', item ->> '$.valueString', NULL) AS text,
    item ->> '$.valueInteger' AS digits,
    CASE WHEN regexp_full_match(digits, '\s*[+-]?\d+\s*') THEN try_cast(digits AS BIGINT)
         WHEN json_type(item, '$.valueInteger') = 'BOOLEAN' THEN digits::BOOLEAN::BIGINT
         WHEN json_type(item, '$.valueInteger') = 'DOUBLE'
         THEN try_cast(trunc(digits::DOUBLE) AS BIGINT) END AS whole
  FROM message_elements WHERE member = 'extension'),
found AS (
  SELECT msg_partition, msg_offset,
    arg_max(text, place) FILTER (url LIKE '%/patient-prenom') AS prenom,
    arg_max(text, place) FILTER (url LIKE '%/patient-nom') AS nom,
    arg_max(text, place) FILTER (url LIKE '%/patient-genre') AS genre,
    arg_max(text, place) FILTER (url LIKE '%/patient-groupe-age') AS groupe,
    arg_max(whole, place) FILTER (url LIKE '%/patient-age') AS age,
    arg_max(whole, place) FILTER (url LIKE '%/niveau-stress') AS stress,
    arg_max(number, place) FILTER (url LIKE '%/patient-imc') AS imc,
    arg_max(number, place) FILTER (url LIKE '%/patient-poids') AS poids,
    arg_max(number, place) FILTER (url LIKE '%/patient-taille') AS taille
  FROM parsed_messages LEFT JOIN extensions USING (msg_partition, msg_offset)
  WHERE kind = 'object'
  GROUP BY ALL)
SELECT msg_partition, msg_offset,
  coalesce(prenom, 'Inconnu') AS prenom_patient, coalesce(nom, 'Patient') AS nom_famille_patient,
  trim(prenom_patient || ' ' || nom_famille_patient, (FROM white_space)) AS nom_patient,
  coalesce(genre, 'H') AS genre_patient, coalesce(groupe, 'adulte') AS groupe_age_patient,
  coalesce(age, 0) AS age_patient, coalesce(stress, 5) AS niveau_stress,
  coalesce(imc, 22) AS imc_patient, coalesce(poids, 70) AS poids_patient,
  coalesce(taille, 1.7) AS taille_patient
FROM found
