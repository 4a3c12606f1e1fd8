-- Patients, cases and rate per risk tier.
SELECT CASE WHEN cholesterol > 240 AND resting_bp > 140 THEN 'High Risk' WHEN coalesce(cholesterol > 200, false) OR coalesce(resting_bp > 120, false) THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level, CAST(count(*) AS BIGINT) AS patient_count,
       CAST(count_if(target = 1) AS BIGINT) AS disease_count,
       CAST(count_if(target = 1) AS DOUBLE) / count(*) AS disease_rate
FROM patients GROUP BY 1
