-- Per person: latest readings and tier, first tier, exam count, limits exceeded at the latest exam.
WITH e AS (SELECT DISTINCT ON (record_id) person_id, record_id, observed_at, (CASE WHEN isnan(cholesterol) THEN NULL ELSE cholesterol END) AS cholesterol,
                  (CASE WHEN isnan(resting_bp) THEN NULL ELSE resting_bp END) AS resting_bp, (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END) AS bmi, CASE WHEN (CASE WHEN isnan(cholesterol) THEN NULL ELSE cholesterol END) > 240 AND (CASE WHEN isnan(resting_bp) THEN NULL ELSE resting_bp END) > 140 THEN 'High Risk' WHEN coalesce((CASE WHEN isnan(cholesterol) THEN NULL ELSE cholesterol END) > 200, false) OR coalesce((CASE WHEN isnan(resting_bp) THEN NULL ELSE resting_bp END) > 120, false) THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level FROM exam_staged),
r AS (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY observed_at DESC, record_id DESC) AS last_rank,
             row_number() OVER (PARTITION BY person_id ORDER BY observed_at, record_id) AS first_rank,
             count(*) OVER (PARTITION BY person_id) AS exams FROM e),
last AS (SELECT * FROM r WHERE last_rank = 1),
first AS (SELECT person_id, risk_level AS first_risk_level FROM r WHERE first_rank = 1)
SELECT l.person_id, CAST(l.exams AS BIGINT) AS exams, l.record_id AS last_record_id, l.observed_at AS last_observed_at,
       l.cholesterol AS last_cholesterol, l.resting_bp AS last_resting_bp, l.bmi AS last_bmi,
       l.risk_level AS last_risk_level, f.first_risk_level,
       CAST((SELECT count(*) FROM healthy_limits h WHERE (h.measure = 'cholesterol' AND l.cholesterol >= h.limit_value)
              OR (h.measure = 'resting_bp' AND l.resting_bp >= h.limit_value)
              OR (h.measure = 'bmi' AND l.bmi >= h.limit_value)) AS INTEGER) AS limits_exceeded
FROM last l JOIN first f ON l.person_id = f.person_id
