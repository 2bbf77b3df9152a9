SELECT * REPLACE (score_risque::DOUBLE AS score_risque) FROM (VALUES
  ('HYPOTENSION', 'HYPOTENSION', true, 0.55, 'MOYEN'),
  ('NORMALE', 'AUCUN', false, 0.05, 'AUCUN'),
  ('ELEVEE', 'ELEVEE', true, 0.25, 'BAS'),
  ('HYPERTENSION_STADE_1', 'HYPERTENSION', true, 0.55, 'MOYEN'),
  ('HYPERTENSION_STADE_2', 'HYPERTENSION', true, 0.80, 'ELEVE'),
  ('CRISE_HYPERTENSIVE', 'HYPERTENSION', true, 0.95, 'CRITIQUE')
) verdicts(categorie, type_anomalie, anomalie_detectee, score_risque, niveau_alerte)
