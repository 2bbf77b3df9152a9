-- uses: category_grid
WITH adjusted AS (
  SELECT DISTINCT *, greatest(1, least(10, coalesce(niveau_stress, 5))) AS level,
    [0, 0, 2, 4, 6, 9, 12, 15, 18, 21][level]::DOUBLE AS impact,
    least(240, systolique + impact) AS systolique_ajustee,
    least(140, diastolique + impact / 2, systolique_ajustee - 15) AS diastolique_ajustee
  FROM bp_readings
  WHERE systolique BETWEEN 70 AND 240 AND diastolique BETWEEN 40 AND 140
    AND diastolique + 15 < systolique)
SELECT * EXCLUDE (s, d), systolique >= 180 OR diastolique >= 120 AS high,
  epoch_us(received_at) AS micros, make_timestamp(epoch_us(measured_at)) AS measured_utc,
  sin(2 * pi() * (hour(measured_utc) + minute(measured_utc) / 60 - 4) / 24) AS wave,
  coalesce(nullif(duree_crise_secondes, 'NaN'), 45) AS hold,
  row_number() OVER (PARTITION BY id_patient ORDER BY received_at, reading_id) AS n
FROM adjusted JOIN category_grid ON s = floor(systolique_ajustee) AND d = floor(diastolique_ajustee)
