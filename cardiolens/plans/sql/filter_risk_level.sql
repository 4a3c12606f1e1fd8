-- Patients in the high and medium risk tiers.
SELECT patient_id, risk_level FROM (SELECT patient_id, CASE WHEN cholesterol > 240 AND resting_bp > 140 THEN 'High Risk' WHEN coalesce(cholesterol > 200, false) OR coalesce(resting_bp > 120, false) THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level FROM patients)
WHERE risk_level IN ('High Risk', 'Medium Risk')
