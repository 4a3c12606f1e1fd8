-- Change in readings and risk tier between successive exams of a person.
WITH e AS (SELECT DISTINCT ON (record_id) person_id, record_id, observed_at, (CASE WHEN isnan(cholesterol) THEN NULL ELSE cholesterol END) AS cholesterol,
                  (CASE WHEN isnan(resting_bp) THEN NULL ELSE resting_bp END) AS resting_bp, CASE WHEN (CASE WHEN isnan(cholesterol) THEN NULL ELSE cholesterol END) > 240 AND (CASE WHEN isnan(resting_bp) THEN NULL ELSE resting_bp END) > 140 THEN 'High Risk' WHEN coalesce((CASE WHEN isnan(cholesterol) THEN NULL ELSE cholesterol END) > 200, false) OR coalesce((CASE WHEN isnan(resting_bp) THEN NULL ELSE resting_bp END) > 120, false) THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level FROM exam_staged),
w AS (SELECT *, lag(record_id) OVER o AS prev_record_id, lag(observed_at) OVER o AS prev_observed_at,
             lag(cholesterol) OVER o AS prev_cholesterol, lag(resting_bp) OVER o AS prev_bp,
             lag(risk_level) OVER o AS prev_risk_level
      FROM e WINDOW o AS (PARTITION BY person_id ORDER BY observed_at, record_id)),
r AS (SELECT *, CASE risk_level WHEN 'Low Risk' THEN 0 WHEN 'Medium Risk' THEN 1 ELSE 2 END AS now_rank,
             CASE prev_risk_level WHEN 'Low Risk' THEN 0 WHEN 'Medium Risk' THEN 1 ELSE 2 END AS prev_rank FROM w)
SELECT person_id, record_id, prev_record_id,
       CAST(epoch_us(observed_at) - epoch_us(prev_observed_at) AS DOUBLE) / 86400000000.0 AS days_between,
       cholesterol - prev_cholesterol AS cholesterol_change, resting_bp - prev_bp AS bp_change,
       prev_risk_level, risk_level,
       CASE WHEN now_rank > prev_rank THEN 'up' WHEN now_rank < prev_rank THEN 'down' ELSE 'same' END AS tier_change
FROM r WHERE prev_record_id IS NOT NULL
