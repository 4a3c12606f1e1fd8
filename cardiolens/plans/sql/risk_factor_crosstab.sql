-- Fasting blood sugar by exercise angina: patients, cases and mean cholesterol.
SELECT fasting_blood_sugar, exercise_induced_angina, CAST(count(*) AS BIGINT) AS patient_count,
       CAST(count_if(target = 1) AS BIGINT) AS disease_count,
       CASE WHEN count(cholesterol) > 0 THEN CAST((200 * CAST(sum(cholesterol) AS HUGEINT) + count(cholesterol)) // (2 * count(cholesterol)) AS DOUBLE) / 100 END AS avg_cholesterol
FROM patients GROUP BY 1, 2
