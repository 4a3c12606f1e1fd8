-- Patients per disease status and share of all patients.
WITH g AS (SELECT target, count(*) AS n FROM patients GROUP BY target)
SELECT target, CAST(n AS BIGINT) AS patient_count,
       CAST((20000 * CAST(n AS HUGEINT) + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DOUBLE) / 100 AS percentage
FROM g
