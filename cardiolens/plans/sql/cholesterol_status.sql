-- Dashboard status on the raw reading and extract category on the rounded reading.
SELECT DISTINCT ON (record_id) record_id, cholesterol,
       CASE WHEN cholesterol < 200 THEN 'Normal' WHEN cholesterol < 240 THEN 'Borderline High' ELSE 'High' END AS cholesterol_status,
       CASE WHEN round(cholesterol) < 200 THEN 'Normal' WHEN round(cholesterol) BETWEEN 200 AND 239 THEN 'Borderline High' ELSE 'High' END AS cholesterol_category
FROM exam_staged
