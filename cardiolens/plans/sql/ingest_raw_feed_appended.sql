-- Rows a feed load appends, without the load time.
WITH split AS (
  SELECT *, list_transform(string_split(line, ','), lambda x: trim(x)) AS t FROM exam_feed
), checked AS (
  SELECT *, len(t) <> 14 OR len(list_filter(t, lambda x: NOT (x IN ('', '?', 'NA') OR regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?')))) > 0 AS malformed
  FROM split
), parsed AS (
  SELECT line_id, batch_file, line_no, received_at, line,
         CASE WHEN NOT malformed AND t[1] NOT IN ('', '?', 'NA') THEN CAST(t[1] AS DOUBLE) END AS age,
         CASE WHEN NOT malformed AND t[2] NOT IN ('', '?', 'NA') THEN CAST(t[2] AS DOUBLE) END AS gender,
         CASE WHEN NOT malformed AND t[3] NOT IN ('', '?', 'NA') THEN CAST(t[3] AS DOUBLE) END AS chest_pain_type,
         CASE WHEN NOT malformed AND t[4] NOT IN ('', '?', 'NA') THEN CAST(t[4] AS DOUBLE) END AS resting_bp,
         CASE WHEN NOT malformed AND t[5] NOT IN ('', '?', 'NA') THEN CAST(t[5] AS DOUBLE) END AS cholesterol,
         CASE WHEN NOT malformed AND t[6] NOT IN ('', '?', 'NA') THEN CAST(t[6] AS DOUBLE) END AS fasting_blood_sugar,
         CASE WHEN NOT malformed AND t[7] NOT IN ('', '?', 'NA') THEN CAST(t[7] AS DOUBLE) END AS resting_ecg,
         CASE WHEN NOT malformed AND t[8] NOT IN ('', '?', 'NA') THEN CAST(t[8] AS DOUBLE) END AS max_heart_rate,
         CASE WHEN NOT malformed AND t[9] NOT IN ('', '?', 'NA') THEN CAST(t[9] AS DOUBLE) END AS exercise_induced_angina,
         CASE WHEN NOT malformed AND t[10] NOT IN ('', '?', 'NA') THEN CAST(t[10] AS DOUBLE) END AS oldpeak,
         CASE WHEN NOT malformed AND t[11] NOT IN ('', '?', 'NA') THEN CAST(t[11] AS DOUBLE) END AS slope,
         CASE WHEN NOT malformed AND t[12] NOT IN ('', '?', 'NA') THEN CAST(t[12] AS DOUBLE) END AS num_major_vessels,
         CASE WHEN NOT malformed AND t[13] NOT IN ('', '?', 'NA') THEN CAST(t[13] AS DOUBLE) END AS thal,
         CASE WHEN NOT malformed AND t[14] NOT IN ('', '?', 'NA') THEN CAST(t[14] AS DOUBLE) END AS target,
         malformed
  FROM checked
), assessed AS (
  SELECT *, CASE WHEN malformed THEN 'malformed'
                 WHEN age IS NULL OR gender IS NULL OR chest_pain_type IS NULL OR resting_bp IS NULL OR cholesterol IS NULL OR fasting_blood_sugar IS NULL OR resting_ecg IS NULL OR max_heart_rate IS NULL OR exercise_induced_angina IS NULL OR oldpeak IS NULL OR slope IS NULL OR num_major_vessels IS NULL OR thal IS NULL OR target IS NULL THEN 'incomplete'
                 WHEN gender NOT IN (0, 1) THEN 'invalid_gender'
                 WHEN abs(round(oldpeak, 1)) >= 100 OR abs(round(age)) > 2147483647 OR abs(round(chest_pain_type)) > 2147483647 OR abs(round(resting_bp)) > 2147483647 OR abs(round(cholesterol)) > 2147483647 OR abs(round(resting_ecg)) > 2147483647 OR abs(round(max_heart_rate)) > 2147483647 OR abs(round(slope)) > 2147483647 OR abs(round(num_major_vessels)) > 2147483647 OR abs(round(thal)) > 2147483647 THEN 'out_of_range' END AS reason
  FROM parsed
)
SELECT CAST(row_number() OVER (ORDER BY received_at, batch_file, line_no, line_id) + (SELECT coalesce(max(patient_id), 0) FROM patients) AS BIGINT) AS patient_id,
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
