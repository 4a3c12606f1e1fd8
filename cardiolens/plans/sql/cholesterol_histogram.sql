-- Patients per 20 mg/dl cholesterol bin and category.
SELECT CAST(floor(cholesterol / 20) * 20 AS INTEGER) AS bin_start,
       CASE WHEN cholesterol < 200 THEN 'Normal' WHEN cholesterol BETWEEN 200 AND 239 THEN 'Borderline High' ELSE 'High' END AS cholesterol_category,
       CAST(count(*) AS BIGINT) AS patient_count
FROM patients GROUP BY 1, 2
