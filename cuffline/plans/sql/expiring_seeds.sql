-- uses: calm_seeds
SELECT * REPLACE (86400 AS memory) FROM calm_seeds
