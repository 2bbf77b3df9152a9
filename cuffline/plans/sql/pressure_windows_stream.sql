-- uses: usable_readings
SELECT id_patient, to_timestamp(epoch(date_trunc('minute', measured_utc))) AS window_start,
  count(*) AS readings, avg(systolique) AS mean_sys, avg(diastolique) AS mean_dia,
  max(systolique) AS max_sys, min(diastolique) AS min_dia
FROM usable_readings WHERE abs(micros - epoch_us(measured_at)) <= 600000000 GROUP BY ALL
