-- Raw feed lines parsed into 14 numeric fields with a malformed flag.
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
)
SELECT line_id, age, gender, chest_pain_type, resting_bp, cholesterol, fasting_blood_sugar, resting_ecg, max_heart_rate, exercise_induced_angina, oldpeak, slope, num_major_vessels, thal, target, malformed FROM parsed
