WITH outcomes AS (
  SELECT unnest(['profile_age', 'profile_imc', 'profile_sys', 'profile_dia', 'profile_gap'])
    AS rule,
    unnest([age BETWEEN 0 AND 150, nullif(imc, 'NaN') BETWEEN 10 AND 60,
      nullif(moyenne_sys, 'NaN') BETWEEN 70 AND 240, nullif(moyenne_dia, 'NaN') BETWEEN 40 AND 140,
      nullif(moyenne_dia, 'NaN') < nullif(moyenne_sys, 'NaN') - 15]) AS holds
  FROM patient_profiles
  UNION ALL
  SELECT unnest(['reading_sys', 'reading_dia', 'reading_gap']),
    unnest([systolique BETWEEN 70 AND 240, diastolique BETWEEN 40 AND 140,
      diastolique < systolique::BIGINT - 15])
  FROM (SELECT DISTINCT * FROM bp_readings))
SELECT rule, count(*) FILTER (holds) AS passed, count(*) FILTER (NOT holds) AS failed,
  count(*) - count(holds) AS missing
FROM outcomes GROUP BY rule
