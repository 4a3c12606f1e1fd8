-- Patients per named chest pain category and disease label.
SELECT CASE WHEN chest_pain_type = 0 THEN 'Typical Angina' WHEN chest_pain_type = 1 THEN 'Atypical Angina' WHEN chest_pain_type = 2 THEN 'Non-anginal Pain' ELSE 'Asymptomatic' END AS chest_pain_category, CASE WHEN target = 1 THEN 'Yes' ELSE 'No' END AS has_disease,
       CAST(count(*) AS BIGINT) AS patient_count
FROM patients GROUP BY 1, 2
