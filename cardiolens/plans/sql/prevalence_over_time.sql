-- Exams, cases and rate per UTC calendar month of examination.
WITH e AS (SELECT DISTINCT ON (record_id) * FROM exam_staged WHERE age IS NOT NULL AND NOT isnan(age) AND target IS NOT NULL AND NOT isnan(target) AND gender IN (0, 1))
SELECT CAST(date_trunc('month', timezone('UTC', observed_at)) AS DATE) AS month, CAST(count(*) AS BIGINT) AS exams,
       CAST(count_if(target > 0) AS BIGINT) AS cases, CAST(count_if(target > 0) AS DOUBLE) / count(*) AS disease_rate
FROM e GROUP BY 1 ORDER BY 1
