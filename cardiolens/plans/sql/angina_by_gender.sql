-- Mean age, patients and cases per exercise angina status and gender.
SELECT exercise_induced_angina, gender,
       CAST((20000 * CAST(sum(age) AS HUGEINT) + count(age)) // (2 * count(age)) AS DOUBLE) / 10000 AS avg_age,
       CAST(count(*) AS BIGINT) AS patient_count, CAST(count_if(target = 1) AS BIGINT) AS disease_count
FROM patients GROUP BY 1, 2
