-- uses: calm_seeds AS crisis_seeds, crisis_walk
SELECT s.reading_id AS start_reading_id, s.id_patient, count(r.n) AS readings_before,
  count(*) FILTER (r.niveau_alerte IN ('ELEVE', 'CRITIQUE')) AS warnings,
  max(s.micros - r.micros) FILTER (r.niveau_alerte IN ('ELEVE', 'CRITIQUE')) / 1e6 AS lead_seconds,
  min(r.systolique) AS lowest_systolique
FROM crisis_walk s LEFT JOIN crisis_walk r
  ON r.id_patient = s.id_patient AND r.n < s.n AND r.micros >= s.micros - 120000000
WHERE s.event = 'START' GROUP BY ALL
