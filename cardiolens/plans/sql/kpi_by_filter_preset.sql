-- Headline numbers per saved filter preset.
WITH m AS (SELECT f.preset_id, p.* FROM patients p JOIN filter_presets f ON coalesce((f.age_min IS NULL OR p.age >= f.age_min) AND (f.age_max IS NULL OR p.age <= f.age_max)
  AND (f.cholesterol_min IS NULL OR p.cholesterol >= f.cholesterol_min) AND (f.cholesterol_max IS NULL OR p.cholesterol <= f.cholesterol_max)
  AND (f.bp_min IS NULL OR p.resting_bp >= f.bp_min) AND (f.bp_max IS NULL OR p.resting_bp <= f.bp_max)
  AND (f.gender IS NULL OR f.gender = 'All' OR p.gender = f.gender)
  AND (f.disease_status IS NULL OR f.disease_status = 'All' OR (f.disease_status = 'With Disease' AND p.target = 1)
       OR (f.disease_status = 'Without Disease' AND p.target = 0))
  AND (f.risk_levels IS NULL OR list_contains(f.risk_levels, CASE WHEN p.cholesterol > 240 AND p.resting_bp > 140 THEN 'High Risk' WHEN coalesce(p.cholesterol > 200, false) OR coalesce(p.resting_bp > 120, false) THEN 'Medium Risk' ELSE 'Low Risk' END)), false)),
k AS (SELECT preset_id, count(*) AS n, count_if(target = 1) AS cases, sum(age) AS age_sum, count(age) AS age_n,
             count(*) FILTER (WHERE cholesterol > 240 AND resting_bp > 140 AND age > 50) AS high FROM m GROUP BY preset_id)
SELECT f.preset_id, CAST(coalesce(k.n, 0) AS BIGINT) AS total_patients,
       CASE WHEN k.n > 0 THEN CAST((2000 * CAST(k.cases AS HUGEINT) + k.n) // (2 * k.n) AS DOUBLE) / 10 END AS disease_prevalence,
       CASE WHEN k.age_n > 0 THEN CAST((20 * CAST(k.age_sum AS HUGEINT) + k.age_n) // (2 * k.age_n) AS DOUBLE) / 10 END AS avg_age,
       CAST(coalesce(k.high, 0) AS BIGINT) AS high_risk_patients
FROM filter_presets f LEFT JOIN k ON f.preset_id = k.preset_id
