-- Each exam's gap to the healthy limit of each measure, beside its risk tier.
WITH e AS (SELECT DISTINCT ON (record_id) record_id, person_id, cholesterol, resting_bp, bmi,
                  CASE WHEN (CASE WHEN isnan(cholesterol) THEN NULL ELSE cholesterol END) > 240 AND (CASE WHEN isnan(resting_bp) THEN NULL ELSE resting_bp END) > 140 THEN 'High Risk' WHEN coalesce((CASE WHEN isnan(cholesterol) THEN NULL ELSE cholesterol END) > 200, false) OR coalesce((CASE WHEN isnan(resting_bp) THEN NULL ELSE resting_bp END) > 120, false) THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level FROM exam_staged),
l AS (SELECT record_id, person_id, risk_level, 'cholesterol' AS measure, cholesterol AS value FROM e
      UNION ALL SELECT record_id, person_id, risk_level, 'resting_bp', resting_bp FROM e
      UNION ALL SELECT record_id, person_id, risk_level, 'bmi', bmi FROM e)
SELECT l.record_id, l.person_id, l.measure, l.value, h.limit_value, l.value - h.limit_value AS gap,
       l.value >= h.limit_value AS above_limit, l.risk_level
FROM l JOIN healthy_limits h ON h.measure = l.measure
WHERE l.value IS NOT NULL AND NOT isnan(l.value)
