-- uses: calm_seeds AS crisis_seeds, crisis_walk
SELECT reading_id, id_patient, event, counter::INT AS counter, in_crisis AS flagged FROM crisis_walk
