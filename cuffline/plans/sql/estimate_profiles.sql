-- uses: usable_readings
SELECT id_patient, count(*) AS readings, avg(systolique) AS mean_sys, avg(diastolique) AS mean_dia,
  stddev_samp(systolique) AS sd_sys, stddev_samp(diastolique) AS sd_dia,
  nullif(corr(systolique, diastolique), 'NaN') AS sys_dia_correlation
FROM usable_readings GROUP BY id_patient
