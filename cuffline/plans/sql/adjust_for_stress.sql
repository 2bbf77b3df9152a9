-- uses: usable_readings
SELECT reading_id, level, impact, systolique_ajustee, diastolique_ajustee FROM usable_readings
