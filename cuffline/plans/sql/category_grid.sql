-- uses: category_verdicts
-- All thresholds are whole numbers, so pressures can be looked up by their floors.
WITH systolics AS (SELECT unnest(range(70, 241)) AS s),
grid AS (SELECT s, unnest(range(40, 141)) AS d FROM systolics)
SELECT *, niveau_alerte IN ('MOYEN', 'ELEVE', 'CRITIQUE') AS alerting
FROM grid JOIN category_verdicts ON categorie =
  CASE WHEN s < 90 OR d < 60 THEN 'HYPOTENSION'
       WHEN s >= 180 OR d >= 120 THEN 'CRISE_HYPERTENSIVE'
       WHEN s >= 140 OR d >= 90 THEN 'HYPERTENSION_STADE_2'
       WHEN s >= 130 OR d >= 80 THEN 'HYPERTENSION_STADE_1'
       WHEN s >= 120 THEN 'ELEVEE' ELSE 'NORMALE' END
