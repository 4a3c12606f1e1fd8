-- Row-level risk factor extract.
SELECT patient_id, age, gender, cholesterol, resting_bp, max_heart_rate, fasting_blood_sugar,
       exercise_induced_angina, CASE WHEN chest_pain_type = 0 THEN 'Typical Angina' WHEN chest_pain_type = 1 THEN 'Atypical Angina' WHEN chest_pain_type = 2 THEN 'Non-anginal Pain' ELSE 'Asymptomatic' END AS chest_pain_category, target AS has_disease
FROM patients
