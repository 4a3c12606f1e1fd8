-- Accepted staged readings typed as the patients table stores them.
WITH assessed AS (
  SELECT *, CASE WHEN age IS NULL OR isnan(age) OR gender IS NULL OR isnan(gender) OR chest_pain_type IS NULL OR isnan(chest_pain_type) OR resting_bp IS NULL OR isnan(resting_bp) OR cholesterol IS NULL OR isnan(cholesterol) OR fasting_blood_sugar IS NULL OR isnan(fasting_blood_sugar) OR resting_ecg IS NULL OR isnan(resting_ecg) OR max_heart_rate IS NULL OR isnan(max_heart_rate) OR exercise_induced_angina IS NULL OR isnan(exercise_induced_angina) OR oldpeak IS NULL OR isnan(oldpeak) OR slope IS NULL OR isnan(slope) OR num_major_vessels IS NULL OR isnan(num_major_vessels) OR thal IS NULL OR isnan(thal) OR target IS NULL OR isnan(target) THEN 'incomplete'
                 WHEN gender NOT IN (0, 1) THEN 'invalid_gender'
                 WHEN abs(round(oldpeak, 1)) >= 100 THEN 'out_of_range' END AS reason
  FROM exam_staged
)
SELECT record_id,
       CAST(round(age) AS INTEGER) AS age,
       CASE WHEN gender = 1 THEN 'Male' WHEN gender = 0 THEN 'Female' END AS gender,
       CAST(round(chest_pain_type) AS INTEGER) AS chest_pain_type,
       CAST(round(resting_bp) AS INTEGER) AS resting_bp,
       CAST(round(cholesterol) AS INTEGER) AS cholesterol,
       fasting_blood_sugar <> 0 AS fasting_blood_sugar,
       CAST(round(resting_ecg) AS INTEGER) AS resting_ecg,
       CAST(round(max_heart_rate) AS INTEGER) AS max_heart_rate,
       exercise_induced_angina <> 0 AS exercise_induced_angina,
       CAST(round(oldpeak, 1) AS DECIMAL(3,1)) AS oldpeak,
       CAST(round(slope) AS INTEGER) AS slope,
       CAST(round(num_major_vessels) AS INTEGER) AS num_major_vessels,
       CAST(round(thal) AS INTEGER) AS thal,
       CASE WHEN target > 0 THEN 1 ELSE 0 END AS target
FROM assessed WHERE reason IS NULL
