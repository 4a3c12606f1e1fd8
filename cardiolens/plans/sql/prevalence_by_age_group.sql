-- Patients per age group and disease label.
SELECT CASE WHEN age < 40 THEN 'Under 40' WHEN age BETWEEN 40 AND 50 THEN '40-50' WHEN age BETWEEN 51 AND 60 THEN '51-60' ELSE 'Over 60' END AS age_group,
       CASE WHEN target = 1 THEN 'Yes' ELSE 'No' END AS has_disease,
       CAST(count(*) AS BIGINT) AS patient_count
FROM patients GROUP BY 1, 2
