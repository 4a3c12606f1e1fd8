-- Patients, cases and percent with disease per chest pain code.
WITH g AS (SELECT chest_pain_type, count(*) AS n, count_if(target = 1) AS k FROM patients GROUP BY chest_pain_type)
SELECT chest_pain_type, CAST(n AS BIGINT) AS total_patients, CAST(k AS BIGINT) AS with_disease,
       CAST((20000 * CAST(k AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS disease_rate
FROM g ORDER BY disease_rate DESC, chest_pain_type NULLS FIRST
