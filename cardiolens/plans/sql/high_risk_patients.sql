-- Patients over 50 with cholesterol above 240 and BP above 140, oldest first.
SELECT patient_id, age, gender, cholesterol, resting_bp, max_heart_rate, target FROM patients
WHERE cholesterol > 240 AND resting_bp > 140 AND age > 50 ORDER BY age DESC, patient_id
