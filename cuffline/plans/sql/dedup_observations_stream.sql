-- uses: records
SELECT id, day, msg_partition, msg_offset, id_patient, lecture_pa
FROM records QUALIFY arrival = min(arrival) OVER (PARTITION BY id, day)
