-- Patients meeting every condition of each saved filter preset.
SELECT f.preset_id, p.patient_id FROM patients p JOIN filter_presets f ON coalesce((f.age_min IS NULL OR p.age >= f.age_min) AND (f.age_max IS NULL OR p.age <= f.age_max)
  AND (f.cholesterol_min IS NULL OR p.cholesterol >= f.cholesterol_min) AND (f.cholesterol_max IS NULL OR p.cholesterol <= f.cholesterol_max)
  AND (f.bp_min IS NULL OR p.resting_bp >= f.bp_min) AND (f.bp_max IS NULL OR p.resting_bp <= f.bp_max)
  AND (f.gender IS NULL OR f.gender = 'All' OR p.gender = f.gender)
  AND (f.disease_status IS NULL OR f.disease_status = 'All' OR (f.disease_status = 'With Disease' AND p.target = 1)
       OR (f.disease_status = 'Without Disease' AND p.target = 0))
  AND (f.risk_levels IS NULL OR list_contains(f.risk_levels, CASE WHEN p.cholesterol > 240 AND p.resting_bp > 140 THEN 'High Risk' WHEN coalesce(p.cholesterol > 200, false) OR coalesce(p.resting_bp > 120, false) THEN 'Medium Risk' ELSE 'Low Risk' END)), false)
