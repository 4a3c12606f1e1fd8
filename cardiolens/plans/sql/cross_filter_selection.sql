-- Patients matching at least one pick of each chart selection.
SELECT DISTINCT c.selection_id, p.patient_id FROM patients p JOIN chart_selections c ON coalesce((c.age_group IS NULL OR lower(trim(c.age_group)) = lower(CASE WHEN p.age < 40 THEN 'Under 40' WHEN p.age BETWEEN 40 AND 50 THEN '40-50' WHEN p.age BETWEEN 51 AND 60 THEN '51-60' ELSE 'Over 60' END)) AND (c.gender IS NULL OR lower(trim(c.gender)) = lower(trim(p.gender))), false)
