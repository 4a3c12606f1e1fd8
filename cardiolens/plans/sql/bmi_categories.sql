-- Body-mass index class per exam.
SELECT DISTINCT ON (record_id) record_id, bmi,
       CASE WHEN bmi < 18.5 THEN 'Underweight' WHEN bmi < 25 THEN 'Normal' WHEN bmi < 30 THEN 'Overweight' ELSE 'Obese' END AS bmi_category
FROM exam_staged
