-- Row-level demographics extract.
SELECT patient_id, age, gender, CASE WHEN age < 40 THEN 'Under 40' WHEN age BETWEEN 40 AND 50 THEN '40-50' WHEN age BETWEEN 51 AND 60 THEN '51-60' ELSE 'Over 60' END AS age_group, target AS has_disease FROM patients
