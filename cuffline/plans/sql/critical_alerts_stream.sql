-- uses: records
SELECT msg_partition, msg_offset, received_at AS ts, id, id_patient, nom_patient, lecture_pa
FROM records WHERE niveau_alerte = 'CRITIQUE'
