-- Pre-aggregated statistics per gender and age decade.
SELECT gender, CAST(floor(age / 10) * 10 AS BIGINT) AS age_decade, CAST(count(*) AS BIGINT) AS total_patients,
       CAST(count_if(target = 1) AS BIGINT) AS disease_count,
       CASE WHEN count(cholesterol) > 0 THEN CAST((200 * CAST(sum(cholesterol) AS HUGEINT) + count(cholesterol)) // (2 * count(cholesterol)) AS DOUBLE) / 100 END AS avg_cholesterol,
       CASE WHEN count(resting_bp) > 0 THEN CAST((200 * CAST(sum(resting_bp) AS HUGEINT) + count(resting_bp)) // (2 * count(resting_bp)) AS DOUBLE) / 100 END AS avg_bp,
       CASE WHEN count(max_heart_rate) > 0 THEN CAST((200 * CAST(sum(max_heart_rate) AS HUGEINT) + count(max_heart_rate)) // (2 * count(max_heart_rate)) AS DOUBLE) / 100 END AS avg_heart_rate
FROM patients GROUP BY 1, 2 ORDER BY 2 NULLS FIRST, 1 NULLS FIRST
