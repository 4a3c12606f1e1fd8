-- Staged rows whose fourteen readings are all present.
SELECT * FROM exam_staged WHERE age IS NOT NULL AND NOT isnan(age) AND gender IS NOT NULL AND NOT isnan(gender) AND chest_pain_type IS NOT NULL AND NOT isnan(chest_pain_type) AND resting_bp IS NOT NULL AND NOT isnan(resting_bp) AND cholesterol IS NOT NULL AND NOT isnan(cholesterol) AND fasting_blood_sugar IS NOT NULL AND NOT isnan(fasting_blood_sugar) AND resting_ecg IS NOT NULL AND NOT isnan(resting_ecg) AND max_heart_rate IS NOT NULL AND NOT isnan(max_heart_rate) AND exercise_induced_angina IS NOT NULL AND NOT isnan(exercise_induced_angina) AND oldpeak IS NOT NULL AND NOT isnan(oldpeak) AND slope IS NOT NULL AND NOT isnan(slope) AND num_major_vessels IS NOT NULL AND NOT isnan(num_major_vessels) AND thal IS NOT NULL AND NOT isnan(thal) AND target IS NOT NULL AND NOT isnan(target)
