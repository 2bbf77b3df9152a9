-- uses: usable_readings, accepted_patients
WITH long AS (
  SELECT groupe_age, id_patient, impact, wave, unnest(['systolique', 'diastolique']) AS measure,
    unnest([systolique, diastolique]) AS pressure
  FROM usable_readings JOIN accepted_patients USING (id_patient)),
centred AS (
  SELECT *, impact - avg(impact) OVER own AS i, wave - avg(wave) OVER own AS w,
    pressure - avg(pressure) OVER own AS y
  FROM long WINDOW own AS (PARTITION BY id_patient, measure)),
sums AS (
  SELECT groupe_age, measure, count(*) AS readings, count(DISTINCT id_patient) AS patients,
    sum(i * i) AS ii, sum(i * w) AS iw, sum(w * w) AS ww, sum(i * y) AS iy, sum(w * y) AS wy,
    if(ww > 1e-20 AND ii * ww - iw * iw > 1e-10 * ii * ww, ii * ww - iw * iw, NULL) AS determinant
  FROM centred GROUP BY groupe_age, measure)
SELECT groupe_age, measure, readings, patients, (iy * ww - wy * iw) / determinant AS stress_factor,
  (wy * ii - iy * iw) / determinant AS amplitude
FROM sums
