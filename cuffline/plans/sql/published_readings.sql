-- uses: restored_seeds AS crisis_seeds, crisis_walk
SELECT 'obs-' || reading_id AS id, id_patient AS msg_key, systolique, diastolique,
  in_crisis AS flagged, if(in_crisis, 10, 9) AS extensions
FROM crisis_walk
