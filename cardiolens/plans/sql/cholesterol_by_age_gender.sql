-- Mean recorded cholesterol and patients per age group and gender.
SELECT CASE WHEN age < 40 THEN 'Under 40' WHEN age BETWEEN 40 AND 50 THEN '40-50' WHEN age BETWEEN 51 AND 60 THEN '51-60' ELSE 'Over 60' END AS age_group, gender,
       CAST((20000 * CAST(sum(cholesterol) AS HUGEINT) + count(cholesterol)) // (2 * count(cholesterol)) AS DOUBLE) / 10000 AS avg_cholesterol,
       CAST(count(*) AS BIGINT) AS patient_count
FROM patients WHERE cholesterol > 0 GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
