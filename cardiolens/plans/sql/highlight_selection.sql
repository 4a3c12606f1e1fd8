-- For every selection and patient, whether the patient matches a pick of the selection.
SELECT s.selection_id, p.patient_id,
       EXISTS (SELECT 1 FROM chart_selections c WHERE c.selection_id = s.selection_id AND coalesce((c.age_group IS NULL OR lower(trim(c.age_group)) = lower(CASE WHEN p.age < 40 THEN 'Under 40' WHEN p.age BETWEEN 40 AND 50 THEN '40-50' WHEN p.age BETWEEN 51 AND 60 THEN '51-60' ELSE 'Over 60' END)) AND (c.gender IS NULL OR lower(trim(c.gender)) = lower(trim(p.gender))), false)) AS highlighted
FROM (SELECT DISTINCT selection_id FROM chart_selections) s CROSS JOIN patients p
