-- Values outside the documented domains, and repeated patient ids.
SELECT 'gender' AS rule, CAST(count_if(gender NOT IN ('Male', 'Female')) AS BIGINT) AS violations FROM patients
UNION ALL SELECT 'chest_pain_type', CAST(count_if(chest_pain_type NOT IN (0, 1, 2, 3)) AS BIGINT) FROM patients
UNION ALL SELECT 'resting_ecg', CAST(count_if(resting_ecg NOT IN (0, 1, 2)) AS BIGINT) FROM patients
UNION ALL SELECT 'num_major_vessels', CAST(count_if(num_major_vessels NOT IN (0, 1, 2, 3)) AS BIGINT) FROM patients
UNION ALL SELECT 'thal', CAST(count_if(thal NOT IN (3, 6, 7)) AS BIGINT) FROM patients
UNION ALL SELECT 'target', CAST(count_if(target NOT IN (0, 1)) AS BIGINT) FROM patients
UNION ALL SELECT 'duplicate_patient_id', CAST(count(*) AS BIGINT) FROM (SELECT patient_id FROM patients GROUP BY patient_id HAVING count(*) > 1)
