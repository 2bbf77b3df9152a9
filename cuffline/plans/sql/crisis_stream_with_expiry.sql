-- uses: expiring_seeds AS crisis_seeds, crisis_walk
SELECT reading_id, id_patient, event, received_at, make_timestamptz(started) AS crisis_started_at
FROM crisis_walk WHERE event IN ('START', 'END')
