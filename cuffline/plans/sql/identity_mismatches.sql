-- uses: white_space, records, patient_changes
WITH versions AS (
  FROM patient_changes QUALIFY arrival = max(arrival) OVER (PARTITION BY id_patient, received_at)),
paired AS (
  SELECT r.*, v.received_at AS version_at, prenom, nom, (FROM white_space) AS padding
  FROM records r ASOF JOIN versions v
    ON r.id_patient = v.id_patient AND r.received_at >= v.received_at
  WHERE r.id_patient <> '' AND NOT deleted),
folded AS (
  SELECT *, [lower(nfc_normalize(trim(name, padding)))
    FOR name IN [prenom, prenom_patient, nom, nom_famille_patient]] AS names
  FROM paired)
SELECT msg_partition, msg_offset, id_patient, version_at, nom_patient, prenom AS directory_prenom,
  nom AS directory_nom, (names[1] <> names[2]) IS TRUE AS given_differs,
  (names[3] <> names[4]) IS TRUE AS family_differs
FROM folded WHERE given_differs OR family_differs
