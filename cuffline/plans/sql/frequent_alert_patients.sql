-- uses: usable_readings
SELECT id_patient, count(*) AS alerts, (sum(count(*)) OVER ())::BIGINT AS total_alerts
FROM usable_readings WHERE alerting GROUP BY id_patient QUALIFY alerts > 0.002 * total_alerts
