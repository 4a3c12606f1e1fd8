-- Unrounded disease rate and patients per age group and cholesterol category.
SELECT CASE WHEN age < 40 THEN 'Under 40' WHEN age BETWEEN 40 AND 50 THEN '40-50' WHEN age BETWEEN 51 AND 60 THEN '51-60' ELSE 'Over 60' END AS age_group, CASE WHEN cholesterol < 200 THEN 'Normal' WHEN cholesterol BETWEEN 200 AND 239 THEN 'Borderline High' ELSE 'High' END AS cholesterol_category,
       CAST(count_if(target = 1) AS DOUBLE) / count(*) AS disease_rate,
       CAST(count(*) AS BIGINT) AS patient_count
FROM patients GROUP BY 1, 2
