-- Master extract: stored readings plus outcome and bands.
SELECT patient_id, age, gender, chest_pain_type, resting_bp, cholesterol, fasting_blood_sugar, resting_ecg,
       max_heart_rate, exercise_induced_angina, oldpeak, slope, num_major_vessels, thal, target AS has_disease,
       CASE WHEN age < 40 THEN 'Under 40' WHEN age BETWEEN 40 AND 50 THEN '40-50' WHEN age BETWEEN 51 AND 60 THEN '51-60' ELSE 'Over 60' END AS age_group, CASE WHEN cholesterol < 200 THEN 'Normal' WHEN cholesterol BETWEEN 200 AND 239 THEN 'Borderline High' ELSE 'High' END AS cholesterol_category, CASE WHEN resting_bp < 120 THEN 'Normal' WHEN resting_bp BETWEEN 120 AND 139 THEN 'Prehypertension' ELSE 'Hypertension' END AS bp_category
FROM patients
