-- Exams, cases and rate per age group, gender, BMI class, cholesterol status and smoking.
WITH e AS (SELECT DISTINCT ON (record_id) * FROM exam_staged WHERE age IS NOT NULL AND NOT isnan(age) AND target IS NOT NULL AND NOT isnan(target) AND gender IN (0, 1)),
l AS (SELECT CASE WHEN round(age) < 40 THEN 'Under 40' WHEN round(age) BETWEEN 40 AND 50 THEN '40-50' WHEN round(age) BETWEEN 51 AND 60 THEN '51-60' ELSE 'Over 60' END AS age_group,
             CASE WHEN gender = 1 THEN 'Male' ELSE 'Female' END AS gender,
             CASE WHEN bmi < 18.5 THEN 'Underweight' WHEN bmi < 25 THEN 'Normal' WHEN bmi < 30 THEN 'Overweight' ELSE 'Obese' END AS bmi_category,
             CASE WHEN cholesterol < 200 THEN 'Normal' WHEN cholesterol < 240 THEN 'Borderline High' ELSE 'High' END AS cholesterol_status,
             smoker, target FROM e)
SELECT age_group, gender, bmi_category, cholesterol_status, smoker, CAST(count(*) AS BIGINT) AS exams,
       CAST(count_if(target > 0) AS BIGINT) AS cases, CAST(count_if(target > 0) AS DOUBLE) / count(*) AS disease_rate
FROM l GROUP BY ALL HAVING count(*) >= 30
ORDER BY disease_rate DESC, exams DESC, age_group NULLS FIRST, gender NULLS FIRST, bmi_category NULLS FIRST,
         cholesterol_status NULLS FIRST, smoker NULLS FIRST
