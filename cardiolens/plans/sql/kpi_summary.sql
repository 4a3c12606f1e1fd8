-- Headline numbers over all patients, exact half-away-from-zero rounding in integers.
SELECT CAST(count(*) AS BIGINT) AS total_patients,
       CASE WHEN count(*) > 0 THEN CAST((2000 * CAST(count_if(target = 1) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 END AS disease_prevalence,
       CASE WHEN count(age) > 0 THEN CAST((20 * CAST(sum(age) AS HUGEINT) + count(age)) // (2 * count(age)) AS DOUBLE) / 10 END AS avg_age,
       CAST(count(*) FILTER (WHERE cholesterol > 240 AND resting_bp > 140 AND age > 50) AS BIGINT) AS high_risk_patients
FROM patients
