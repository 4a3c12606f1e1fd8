-- People, exams, cases and rate per region and area type, per region and overall.
WITH e AS (SELECT DISTINCT ON (record_id) * FROM exam_staged WHERE age IS NOT NULL AND NOT isnan(age) AND target IS NOT NULL AND NOT isnan(target) AND gender IN (0, 1)),
j AS (SELECT e.person_id, e.target, c.region, lower(trim(c.area_type)) AS area_type
      FROM e LEFT JOIN clinics c ON e.clinic_id = c.clinic_id)
SELECT CASE GROUPING(region, area_type) WHEN 0 THEN 'area' WHEN 1 THEN 'region' ELSE 'all' END AS level,
       region, area_type, CAST(count(DISTINCT person_id) AS BIGINT) AS people, CAST(count(*) AS BIGINT) AS exams,
       CAST(count_if(target > 0) AS BIGINT) AS cases, CAST(count_if(target > 0) AS DOUBLE) / count(*) AS disease_rate
FROM j GROUP BY ROLLUP (region, area_type)
