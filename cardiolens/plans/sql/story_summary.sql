-- Patients, cases and rate per story scene, dimension and value.
WITH e AS (
  SELECT 'overview' AS scene, 'all' AS dimension, 'All' AS value, target FROM patients
  UNION ALL SELECT 'risk_factors', 'cholesterol_category', CASE WHEN cholesterol < 200 THEN 'Normal' WHEN cholesterol BETWEEN 200 AND 239 THEN 'Borderline High' ELSE 'High' END, target FROM patients
  UNION ALL SELECT 'risk_factors', 'bp_category', CASE WHEN resting_bp < 120 THEN 'Normal' WHEN resting_bp BETWEEN 120 AND 139 THEN 'Prehypertension' ELSE 'Hypertension' END, target FROM patients
  UNION ALL SELECT 'risk_factors', 'fasting_blood_sugar', CASE WHEN fasting_blood_sugar THEN 'Yes' WHEN NOT fasting_blood_sugar THEN 'No' END, target FROM patients
  UNION ALL SELECT 'demographics', 'age_group', CASE WHEN age < 40 THEN 'Under 40' WHEN age BETWEEN 40 AND 50 THEN '40-50' WHEN age BETWEEN 51 AND 60 THEN '51-60' ELSE 'Over 60' END, target FROM patients
  UNION ALL SELECT 'demographics', 'gender', gender, target FROM patients
  UNION ALL SELECT 'clinical_indicators', 'chest_pain_category', CASE WHEN chest_pain_type = 0 THEN 'Typical Angina' WHEN chest_pain_type = 1 THEN 'Atypical Angina' WHEN chest_pain_type = 2 THEN 'Non-anginal Pain' ELSE 'Asymptomatic' END, target FROM patients
  UNION ALL SELECT 'clinical_indicators', 'exercise_induced_angina', CASE WHEN exercise_induced_angina THEN 'Yes' WHEN NOT exercise_induced_angina THEN 'No' END, target FROM patients)
SELECT scene, dimension, value, CAST(count(*) AS BIGINT) AS patient_count,
       CAST(count_if(target = 1) AS BIGINT) AS disease_count,
       CAST(count_if(target = 1) AS DOUBLE) / count(*) AS disease_rate
FROM e GROUP BY scene, dimension, value
