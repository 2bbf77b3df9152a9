WITH split AS (
  SELECT id_praticien AS id,
    coalesce(nullif(regexp_extract(nom_praticien, '\S+'), ''), 'Prénom') AS given,
    coalesce(nullif(regexp_replace(nom_praticien, '^\s*\S*\s*', ''), ''), 'Nom') AS family
  FROM practitioners)
SELECT id AS msg_key,
  to_json({'resourceType': 'Practitioner', 'id': id,
    'identifier': [{'system': 'http://example.org/fhir/identifiers/practitioners', 'value': id}],
    'name': [{'use': 'official', 'family': family, 'given': [given], 'prefix': ['Dr']}]
  })::VARCHAR AS msg_value,
  'Practitioner' AS resource_type, id AS identifier_value, given, family, 'Dr' AS prefix
FROM split
