-- Maximum heart rate statistics per age decade.
SELECT CAST(floor(age / 10) * 10 AS BIGINT) AS age_decade,
       CASE WHEN count(max_heart_rate) > 0 THEN CAST((20000 * CAST(sum(max_heart_rate) AS HUGEINT) + count(max_heart_rate)) // (2 * count(max_heart_rate)) AS DOUBLE) / 10000 END AS avg_max_hr,
       min(max_heart_rate) AS min_max_hr, max(max_heart_rate) AS max_max_hr,
       CAST(count(*) AS BIGINT) AS patient_count
FROM patients GROUP BY 1 ORDER BY 1
