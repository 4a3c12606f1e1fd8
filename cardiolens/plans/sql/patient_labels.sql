-- Every dashboard label per patient.
SELECT patient_id, CASE WHEN age < 40 THEN 'Under 40' WHEN age BETWEEN 40 AND 50 THEN '40-50' WHEN age BETWEEN 51 AND 60 THEN '51-60' ELSE 'Over 60' END AS age_group,
       CASE WHEN age < 40 THEN 'Young' WHEN age <= 60 THEN 'Middle-aged' ELSE 'Senior' END AS age_category,
       CAST(floor(age / 10) * 10 AS BIGINT) AS age_decade,
       CASE WHEN chest_pain_type = 0 THEN 'Typical Angina' WHEN chest_pain_type = 1 THEN 'Atypical Angina' WHEN chest_pain_type = 2 THEN 'Non-anginal Pain' ELSE 'Asymptomatic' END AS chest_pain_category, CASE WHEN cholesterol < 200 THEN 'Normal' WHEN cholesterol BETWEEN 200 AND 239 THEN 'Borderline High' ELSE 'High' END AS cholesterol_category, CASE WHEN resting_bp < 120 THEN 'Normal' WHEN resting_bp BETWEEN 120 AND 139 THEN 'Prehypertension' ELSE 'Hypertension' END AS bp_category, CASE WHEN cholesterol > 240 AND resting_bp > 140 THEN 'High Risk' WHEN coalesce(cholesterol > 200, false) OR coalesce(resting_bp > 120, false) THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level,
       CAST(floor(cholesterol / 20) * 20 AS INTEGER) AS cholesterol_bin,
       CASE WHEN target = 1 THEN 'Yes' ELSE 'No' END AS disease_label
FROM patients
