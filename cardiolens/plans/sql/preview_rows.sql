-- The ten patients with the lowest ids.
SELECT * FROM patients ORDER BY patient_id LIMIT 10
